"""Jobs: compositions of operators over the named input tables.

Functions ending in ``_job`` take ``(spark, data_dir)``, read the tables they
need from ``data_dir`` and return the result as a DataFrame.
"""

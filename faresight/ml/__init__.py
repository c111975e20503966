"""Models trained on tables and applied to tables (MLlib pipelines), and
retrieval over text tables."""

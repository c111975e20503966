"""Column expressions used by the table operators; all run inside the JVM."""

from faresight.functions.codes import (
    PAYMENT_TYPES,
    VENDOR_NAMES,
    base_id,
    decode_codes,
    parse_int_text,
    whole_number_int,
)
from faresight.functions.time import (
    duration_minutes,
    duration_seconds,
    format_timestamp,
    from_epoch_millis,
    month_start,
    parse_timestamp,
    to_epoch_millis,
    to_ntz,
)

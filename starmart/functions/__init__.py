"""Column expressions shared by the loads, the star transforms and the reports.

All of them are built-in Spark expressions, so they run inside whole-stage
code generation and never leave the JVM.
"""

from starmart.functions.text import (
    byte_length,
    listener_id,
    os_family,
    parse_user_id,
    simple_lower,
    state_code,
)
from starmart.functions.time import (
    epoch_ms_to_timestamp,
    hour_of,
    iso_week_of,
    start_time_of,
    utc_date_of,
    weekday_sunday0,
    whole_seconds,
)

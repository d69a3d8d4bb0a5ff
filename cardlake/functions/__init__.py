"""Column expressions shared by the jobs (all built-in Spark functions)."""

from cardlake.functions.columns import (
    open_ts,
    amount_is_valid,
    change_ts,
    file_tag,
    full_name,
    parse_amount,
    parse_trans_date,
    same_value,
    tag_to_date,
)

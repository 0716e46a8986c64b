"""Column expressions shared by the pipelines; all run inside the JVM."""

from learnlake.functions.columns import (
    band_values,
    decode_platform,
    decode_regsource,
    div_half_even,
    div_half_up,
    floor_div,
    ipv4_to_long,
    is_integer_text,
    is_plain_decimal_text,
    mask_phone,
    millis_between,
    percent_label,
    ratio_decimal,
    strip_trailing,
)

__all__ = [
    "band_values", "decode_platform", "decode_regsource", "div_half_even",
    "div_half_up", "floor_div", "ipv4_to_long", "is_integer_text",
    "is_plain_decimal_text", "mask_phone", "millis_between", "percent_label",
    "ratio_decimal", "strip_trailing",
]

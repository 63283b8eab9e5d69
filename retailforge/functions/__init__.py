"""Column rules: ``Column -> Column`` functions built from Spark expressions."""

from retailforge.functions.dates import (
    age_band,
    age_years,
    clock_micros,
    days_between,
    is_leap_year,
    is_weekend,
    parse_date,
    parse_datetime,
    parse_datetime_as_date,
    semester,
    week_of_month,
)
from retailforge.functions.numbers import (
    clamp_stock,
    credit_days,
    discount_magnitude,
    low_stock_flag,
    parse_decimal_comma,
    parse_float,
    parse_int,
    percent_to_fraction,
    repair_sign,
)
from retailforge.functions.text import (
    format_ssn,
    impute_email,
    pad_postal_code,
    phone_customer,
    phone_employee,
    phone_provider,
    strip_spaces,
    token_to_boolean,
)

__all__ = [
    "age_band", "age_years", "clock_micros", "days_between", "is_leap_year", "is_weekend", "parse_date",
    "parse_datetime", "parse_datetime_as_date", "semester", "week_of_month",
    "clamp_stock", "credit_days", "discount_magnitude", "low_stock_flag", "parse_decimal_comma",
    "parse_float", "parse_int", "percent_to_fraction", "repair_sign",
    "format_ssn", "impute_email", "pad_postal_code", "phone_customer", "phone_employee",
    "phone_provider", "strip_spaces", "token_to_boolean",
]

"""Column rules that repair raw text: phones, emails, postal codes, IDs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Spanish dialling code used by every phone rule.
COUNTRY_CODE = "34"
# Phone written for an employee who left none.
EMPTY_EMPLOYEE_PHONE = "+34 000 000 000"
# Social security number written when none was given.
EMPTY_SSN = "000-00-0000"
# Token that marks a payment method as available ("yes" with an accent).
AVAILABLE_TOKEN = "Sí"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _digits(c: Column) -> Column:
    return F.regexp_replace(c, "[^0-9]", "")


def pad_postal_code(c: Column | str, width: int = 5) -> Column:
    """Left-pad with ``0`` to ``width``; a longer value keeps its first ``width`` characters."""
    return F.lpad(_col(c), width, "0")


def phone_customer(c: Column | str, code: str = COUNTRY_CODE) -> Column:
    """Customer phone as ``+34 ddd ddd ddd``.

    Keeps the digits; fewer than 9 are left-padded with zeros; more than 9
    lose a leading ``34`` if they have one; the first 9 are printed.
    NULL stays NULL.
    """
    d = _digits(_col(c))
    n = F.length(d)
    nine = (
        F.when(n < 9, F.lpad(d, 9, "0"))
        .when((n > 9) & d.startswith(code), F.substring(d, len(code) + 1, 1 << 30))
        .otherwise(d)
    )
    return F.concat(
        F.lit(f"+{code} "), F.substring(nine, 1, 3), F.lit(" "),
        F.substring(nine, 4, 3), F.lit(" "), F.substring(nine, 7, 3),
    )


def phone_employee(c: Column | str, code: str = COUNTRY_CODE, strip_bare_prefix: bool = False) -> Column:
    """Employee phone with the employee rule, faults included.

    NULL gives ``+34 000 000 000``. Otherwise ``+34`` is prefixed unless the
    text starts with it, everything but digits and ``+`` is removed, and the
    first 12 characters are printed in groups of 3. A bare ``34600111222``
    therefore keeps its own ``34`` and loses its last two digits:
    ``+34 346 001 112``. With ``strip_bare_prefix``, a country code written
    without its ``+`` before nine digits is read as one: ``+34 600 111 222``.
    """
    c = _col(c)
    if strip_bare_prefix:
        c = F.regexp_replace(c, rf"^[^+0-9]*{code}(?=([^0-9]*[0-9]){{9}}[^0-9]*\z)", "")
    prefixed = F.when(c.startswith(f"+{code}"), c).otherwise(F.concat(F.lit(f"+{code}"), c))
    kept = F.regexp_replace(prefixed, r"[^+0-9]", "")
    printed = F.concat(
        F.substring(kept, 1, 3), F.lit(" "), F.substring(kept, 4, 3), F.lit(" "),
        F.substring(kept, 7, 3), F.lit(" "), F.substring(kept, 10, 3),
    )
    return F.when(c.isNull(), F.lit(EMPTY_EMPLOYEE_PHONE)).otherwise(printed)


def phone_provider(c: Column | str, code: str = COUNTRY_CODE) -> Column:
    """Provider phone: each run of 11 digits becomes ``+34 ddd ddd ddd``.

    Keeps the digits, then rewrites, left to right without overlap, every
    run of 11 as the country code plus its last 9 digits (its first two are
    dropped, whatever they are). Fewer digits stay bare. NULL stays NULL.
    """
    return F.regexp_replace(
        _digits(_col(c)),
        "[0-9]{2}([0-9]{3})([0-9]{3})([0-9]{3})",
        f"+{code} $1 $2 $3",
    )


def impute_email(
    email: Column | str,
    name: Column | str,
    store_id: Column | str,
    stem: str = "@gamezone",
    domain_end: str = ".com",
) -> Column:
    """Keep a given email; build a missing one from the name and store.

    The built address is the lower-cased name with whitespace runs as ``.``,
    then ``stem``, the store number zero-padded to 3 digits (``null`` when
    the store is not a whole number) and ``domain_end``. Accents stay; a
    NULL name gives NULL. Given emails are not repaired.
    """
    store = _col(store_id)
    store_number = F.when(store.rlike(r"^[+-]?[0-9]+\z"), store.try_cast("int"))
    store_text = F.coalesce(F.format_string("%03d", store_number), F.lit("null"))
    built = F.concat(
        F.regexp_replace(F.lower(_col(name)), r"\s+", "."),
        F.lit(stem), store_text, F.lit(domain_end),
    )
    return F.coalesce(_col(email), built)


def strip_spaces(c: Column | str) -> Column:
    """Remove every U+0020 space; nothing else is checked or changed."""
    return F.regexp_replace(_col(c), " ", "")


def format_ssn(c: Column | str) -> Column:
    """Social security number as ``ddd-dd-dddd``.

    NULL gives ``000-00-0000``. Otherwise the digits, left-padded with zeros
    to 9 or cut to their first 9.
    """
    c = _col(c)
    nine = F.lpad(_digits(c), 9, "0")
    printed = F.concat(
        F.substring(nine, 1, 3), F.lit("-"), F.substring(nine, 4, 2), F.lit("-"), F.substring(nine, 6, 4)
    )
    return F.when(c.isNull(), F.lit(EMPTY_SSN)).otherwise(printed)


def token_to_boolean(c: Column | str, token: str = AVAILABLE_TOKEN) -> Column:
    """True only for exactly ``token``; any other text and NULL are false."""
    return _col(c).eqNullSafe(F.lit(token))

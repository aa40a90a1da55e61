"""Price text to ``decimal(18,2)`` amounts and currency marks."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from marketlake.functions.text import col, remove_all_ws

AMOUNT_TYPE = "decimal(18,2)"

# A number: digit groups joined by single ',', '.' or space separators.
NUMBER = r"\d+(?:[., ]\d+)*"


def number_value(num: Column) -> Column:
    """Value of one matched number as decimal text.

    A final separator followed by exactly one or two digits is the decimal mark; every
    other separator is digit grouping ('1,234.56', '1 234,56', '$1,200').
    """
    grouped = F.regexp_replace(num, r"[., ](?!\d{1,2}$)", "")
    return F.regexp_replace(grouped, r"[, ]", ".")


def parse_price(c: Column | str, zero_word: str = "FREE") -> Column:
    """``struct<amount decimal(18,2), currency string>`` from free price text.

    With exactly one number, it is the amount and the rest of the text without
    whitespace is the currency (NULL if empty). No number, or several (ranges), gives
    NULLs. The text ``zero_word`` exactly is 0 with no currency.
    """
    text = col(c)
    nums = F.regexp_extract_all(text, F.lit(NUMBER), 0)
    num = F.try_element_at(nums, F.lit(1))
    single = F.size(nums) == 1
    rest = remove_all_ws(F.replace(text, num, F.lit("")))
    amount = (F.when(text == zero_word, F.lit(0).cast(AMOUNT_TYPE))
              .when(single, number_value(num).try_cast(AMOUNT_TYPE)))
    currency = F.when(text == zero_word, F.lit(None).cast("string")).when(single & (rest != ""), rest)
    return F.struct(amount.alias("amount"), currency.alias("currency"))


_PLAIN_DECIMAL = r"^[0-9]+(\.[0-9]+)?$"


def _plain_decimal(t: Column) -> Column:
    return F.when(t.rlike(_PLAIN_DECIMAL), t).try_cast(AMOUNT_TYPE)


def plain_amount(c: Column | str) -> Column:
    """A plain decimal number, rounded to two places; NULL for any other text."""
    t = col(c)
    return F.when(t.rlike(_PLAIN_DECIMAL), t).try_cast("decimal(38,10)").try_cast(AMOUNT_TYPE)


def only_amount(c: Column | str) -> Column:
    """The one number of a price text ('$1,234.50'), or 0 for 'free' in any letter case. NULL for
    no number or several; here a space ends a number."""
    numbers = F.regexp_extract_all(col(c), F.lit(r"[0-9]+(?:[.,][0-9]+)*"), 0)
    return (F.when(F.lower(col(c)) == "free", F.lit(0).cast(AMOUNT_TYPE))
            .when(F.size(numbers) == 1, number_value(F.get(numbers, F.lit(0))).try_cast(AMOUNT_TYPE)))


def euro_comma_amount(c: Column | str) -> Column:
    """'1 234,56 €' style: drop '€' and (no-break) spaces, read ',' as the decimal point."""
    t = F.translate(col(c), "€ \u00a0\u202f", "")
    return _plain_decimal(F.replace(t, F.lit(","), F.lit(".")))


def euro_sign_amount(c: Column | str) -> Column:
    """'12€99' style: '€' is the decimal point."""
    return _plain_decimal(F.replace(col(c), F.lit("€"), F.lit(".")))


def euro_currency(c: Column | str) -> Column:
    c = col(c)
    return F.when(c.contains("€"), F.lit("€"))

"""Normalization and classification of ticker symbols."""

from pyspark.sql import Column
from pyspark.sql.functions import lower, regexp_replace, translate, upper, when

BITCOIN = "BTC-USD"
COIN_SUFFIX = "-USD"

_OUTER_WHITESPACE_PATTERN = r"\A\p{IsWhite_Space}+|\p{IsWhite_Space}+\z"


def clean_symbol(text: Column) -> Column:
    """Uppercase a manually entered symbol and trim surrounding Unicode whitespace."""
    return upper(regexp_replace(text, _OUTER_WHITESPACE_PATTERN, ""))


def asset_class(symbol: Column) -> Column:
    """Return the asset class used to select a symbol's feeds. Only Bitcoin has dedicated feeds."""
    return when(symbol == BITCOIN, "btc").otherwise("equity")


def is_coin(symbol: Column) -> Column:
    """Return whether the symbol is a cryptocurrency, which trades on every calendar day."""
    return symbol.endswith(COIN_SUFFIX)


def slug(symbol: Column) -> Column:
    """Return the symbol's slug for dataset names. ``A-B`` and ``A_B`` map to the same slug."""
    return translate(lower(symbol), "-", "_")

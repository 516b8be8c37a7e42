"""Text cleaning."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters with the Unicode White_Space property, in code point order.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def strip_white_space(column: str) -> Column:
    """Strip leading and trailing Unicode whitespace; Spark's ``trim`` removes only U+0020."""
    return F.btrim(F.col(column), F.lit(WHITE_SPACE))

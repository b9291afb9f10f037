"""Price alerts: quotes whose close jumps from the symbol's previous one.

The previous close must be found in arrival order, and one symbol may have a large part
of all quotes. So each symbol's quotes are cut into `seq` ranges: a window looks back
inside each range, and a range's first quote takes the last close of the ranges before.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

JUMP_PERCENT = 5.0
RANGE_WIDTH = 1_000_000
CLOSES = ("symbol", "seq", "close")


def usable_closes(quotes: DataFrame) -> DataFrame:
    """(symbol, seq, close) of the quotes that can alert: zero, negative and infinite closes are passed over."""
    close = F.col("close")
    return quotes.where((close > 0) & (close < float("inf"))).select(*CLOSES)


def last_closes(closes: DataFrame) -> DataFrame:
    """Each symbol's latest close, one row a symbol."""
    return closes.groupBy("symbol").agg(F.max("seq").alias("seq"), F.max_by("close", "seq").alias("close"))



def price_alerts(closes: DataFrame, carried: DataFrame | None = None, percent: float = JUMP_PERCENT,
                 range_width: int = RANGE_WIDTH) -> DataFrame:
    """(seq, symbol, previous_close, close, pct_change) of every quote that jumps by `percent` or more.

    `carried` holds the last closes of earlier input; they are looked back at and never alert.
    Copies of one `seq` count once.
    """
    rows = closes.select(*CLOSES, F.lit(1).alias("fresh"))
    if carried is not None:
        rows = rows.union(carried.select(*CLOSES, F.lit(0)))
    rows = rows.withColumn("part", F.floor(F.col("seq") / range_width))
    inside = Window.partitionBy("symbol", "part").orderBy("seq", "fresh")
    seen = (rows.withColumns({"_seq": F.lag("seq").over(inside), "_close": F.lag("close").over(inside)})
            .where("fresh = 1 and (_seq is null or _seq < seq)"))
    ends = (rows.groupBy("symbol", "part").agg(F.max_by("close", "seq").alias("last"))
            .withColumn("before", F.lag("last").over(Window.partitionBy("symbol").orderBy("part"))))
    change = (F.col("close") - F.col("previous_close")) / F.col("previous_close") * 100
    return (seen.join(ends, ["symbol", "part"])
            .withColumn("previous_close", F.coalesce("_close", "before")).withColumn("pct_change", change)
            .where(F.abs("pct_change") >= percent)
            .select("seq", "symbol", "previous_close", "close", "pct_change"))

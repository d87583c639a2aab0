"""Document fingerprints by consistent weighted sampling, in DataFrame operations only.

A text is a bag of words, each weighted by the characters it covers.  Every slot of a fingerprint
samples one word: each word draws two gamma variables and an offset from its hash and the slot, which
turn its weight into a rank, and the word of least rank wins.  Two texts agree in a slot with a
probability equal to their generalised Jaccard similarity: the weight they share over the
weight of either.  So the share of equal slots estimates how much of the two texts is the same.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SLOTS = 32
#: Bits of a rank's fraction and of a sample's signature; with 7 bits before the point they fill a positive long.
FRACTION, SIGNATURE = 32, 24


def uniform(bits: Column, low: int, size: int) -> Column:
    """A number between 0 and 1, both excluded, from ``size`` bits of a hash from bit ``low`` on."""
    return (F.shiftrightunsigned(bits, low).bitwiseAND((1 << size) - 1) + F.lit(0.5)) * F.lit(2.0**-size)


def sample(word: Column, log_weight: Column, slot: int) -> Column:
    """Rank of a hashed word in a slot, with the sample's signature in the low bits.

    The negative logarithm of two uniform numbers' product is a gamma variable of shape 2.  The least of
    many draws decides, so that draw has a whole hash to itself.
    """
    first, second = F.xxhash64(word, F.lit(2 * slot)), F.xxhash64(word, F.lit(2 * slot + 1))
    drawn = -F.ln(uniform(first, 32, 32) * uniform(first, 0, 32))
    scale = -F.ln(uniform(second, 44, 20) * uniform(second, 24, 20))
    offset = uniform(second, 0, 24)
    step = F.floor(log_weight / scale + offset)
    rank = F.ln(drawn) - scale * (step - offset + 1)
    signature = (F.shiftrightunsigned(word, 8) + step * 7919).bitwiseAND((1 << SIGNATURE) - 1)
    return F.shiftleft(((rank + 64) * float(1 << FRACTION)).cast("long"), SIGNATURE).bitwiseOR(signature)


def fingerprints(texts: DataFrame, keys: list[str], text_col: str = "text", slots: int = SLOTS) -> DataFrame:
    """Fingerprint of each text that has a word: ``keys`` and ``fingerprint``, an array of ints.

    ``keys`` tell the rows of ``texts`` apart.  If ``texts`` is partitioned by some of them, nothing is shuffled.
    """
    text = F.col(text_col)
    for space in "\t\n\r":
        text = F.replace(text, F.lit(space), F.lit(" "))
    words = texts.select(*keys, F.explode(F.split(text, " ")).alias("word")).where("word <> ''")
    # The last six bits of a word's hash make room for its length.
    hashed = words.select(*keys, F.xxhash64("word").bitwiseAND(~63).bitwiseOR(F.least(F.length("word"), F.lit(63)).cast("long")).alias("word"))
    weighed = hashed.groupBy(*keys, "word").count().withColumn("weight", F.ln(F.col("count") * F.col("word").bitwiseAND(63)))
    least = weighed.groupBy(*keys).agg(*[F.min(sample(F.col("word"), F.col("weight"), k)).alias(f"slot{k}") for k in range(slots)])
    return least.select(*keys, F.array(*[F.col(f"slot{k}").bitwiseAND((1 << SIGNATURE) - 1).cast("int") for k in range(slots)]).alias("fingerprint"))


def likeness(one: Column, other: Column) -> Column:
    """Share of equal slots, 0 to 1.  A text without words (null) is like another such, and unlike any other."""
    equal = F.aggregate(F.arrays_zip(one.alias("a"), other.alias("b")), F.lit(0.0), lambda n, x: n + (x["a"] == x["b"]).cast("int"))
    return F.coalesce(equal / F.size(one), (one.isNull() & other.isNull()).cast("double"))


def with_next(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", parts: int | None = None) -> DataFrame:
    """Documents in ranges of descending ids, with room to look at the next one.

    Returns ``part`` (a range of ids), ``guest``, ``id`` and ``text``.  Each range also holds, as a
    guest, the document that follows its last one; the first document follows the last of all.  A null
    id comes last, a null text is empty.
    """
    parts = parts or 4 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"),
                       F.coalesce(F.col(id_col).cast("long"), F.lit(-(1 << 63))).alias("at"))
    # The upper ends of the ranges are ids that occur, so the next range knows its guest.
    ends = rows.agg(F.percentile_approx("at", [(k + 1) / parts for k in range(parts)], 20 * parts).alias("ends"), F.max("at").alias("last")).first()
    ends = sorted({*(ends["ends"] or []), *([ends["last"]] if ends["last"] is not None else [])}) or [0]
    known, steps = F.lit(ends), [1 << k for k in reversed(range(len(ends).bit_length()))]
    below = F.aggregate(F.lit(steps), F.lit(0), lambda n, step: F.when(
        (n + step <= len(ends)) & (F.get(known, n + step - 1) < F.col("at")), n + step).otherwise(n))  # binary search
    part = F.coalesce(F.least(below, F.lit(len(ends) - 1)), F.lit(0))
    own = F.struct(F.col("found").alias("part"), F.lit(False).alias("guest"))
    guest = F.struct(((F.col("found") + 1) % len(ends)).alias("part"), F.lit(True).alias("guest"))
    placed = rows.withColumn("found", part).withColumn("place", F.explode(
        F.when(F.get(known, F.col("found")) == F.col("at"), F.array(own, guest)).otherwise(F.array(own))))
    return placed.select("place.*", "id", "text").where("part is not null")

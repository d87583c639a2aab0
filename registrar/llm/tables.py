"""Intermediate tables in the checkpoint folder that all executors share."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from registrar.session import stored


def remove(spark, path: str) -> None:
    """Delete a folder that ``stored`` made in this run."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)


def partitions_for(spark, rows: int, rows_each: int) -> int:
    """The session's number of shuffle partitions, or more if one would hold over ``rows_each`` rows."""
    return max(int(spark.conf.get("spark.sql.shuffle.partitions")), -(-rows // rows_each))


def labelled_sample(docs: DataFrame, labels: DataFrame, label_col: str, per_label: int, id_col: str = "doc_id") -> DataFrame:
    """Documents with about ``per_label`` labels of 0 and of 1 each, which are in the column ``label``.

    The labels are drawn first, always the same ones, so only a bounded number of ids meets the documents and no text is
    shuffled.  Of several labels of an id the least counts.
    """
    known = labels.where(F.col(label_col).isin(0, 1)).groupBy(id_col).agg(F.min(label_col).cast("int").alias("label"))
    sizes = {r["label"]: r["count"] for r in known.groupBy("label").count().collect()}
    share = F.when(F.col("label") == 1, per_label / sizes.get(1, 1)).otherwise(per_label / sizes.get(0, 1))
    drawn = known.where(F.pmod(F.xxhash64(F.lit("draw"), id_col), F.lit(1 << 30)) < share * (1 << 30))
    return stored(docs.join(F.broadcast(drawn), id_col), "labelled")[0]

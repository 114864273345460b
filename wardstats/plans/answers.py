"""SQL questions about the warehouse, each answered once for every load."""

from __future__ import annotations

from hashlib import sha256

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardstats.plans.load import Warehouse

ORDER = "_order"
NAME = "name"


def ask(wh: Warehouse, text: str) -> tuple[DataFrame, bool]:
    """The answer to a SQL text on the loaded tables, and whether it was remembered.

    Tables go by their names, such as ``fact_wait_times``. The first answer to a text is stored beside the tables that it
    was read from, in its order, and a repeated text reads that. Every load has a folder of its own, so a new load starts
    without answers. Texts must be equal in every character to share an answer. The text may only read.
    """
    if wh.location is None:
        raise ValueError("answers are remembered for loaded warehouses only")
    stored = f"{wh.location}/answers/{sha256(text.encode()).hexdigest()}"
    try:
        return _read(wh, stored), True
    except AnalysisException:
        pass  # a new question; an answer counts only once it is complete
    wh.register()
    answer = wh.spark.sql(text)
    # Columns may share a name or have none, so they are stored by number and carry their names along.
    plain = answer.toDF(*[f"c{i}" for i in range(len(answer.columns))])
    named = [F.col(c).alias(c, metadata={NAME: name}) for c, name in zip(plain.columns, answer.columns)]
    plain.select(*named, F.monotonically_increasing_id().alias(ORDER)).write.mode("overwrite").parquet(f"{stored}/rows")
    wh.spark.range(1).write.mode("overwrite").parquet(f"{stored}/complete")
    return _read(wh, stored), False


def _read(wh: Warehouse, stored: str) -> DataFrame:
    wh.spark.read.schema("id long").parquet(f"{stored}/complete")  # raises where no complete answer is
    rows = wh.spark.read.parquet(f"{stored}/rows")
    names = [f.metadata[NAME] for f in rows.schema.fields if f.name != ORDER]
    return rows.orderBy(ORDER).drop(ORDER).toDF(*names)

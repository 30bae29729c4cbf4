"""Store intermediate results in the shared checkpoint directory so that they survive executor loss."""

import tempfile
import uuid
from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# A checkpoint keeps its plan's size estimate, and a join multiplies the estimates of its inputs. Over many iterations
# the estimate grows to millions of digits and stalls planning, so it is reset to "unknown" once it reaches this limit.
MAX_PLAUSIBLE_BYTES = 2**128


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may leave it unset."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if sc.master.partition("[")[0] != "local":
            raise ValueError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="halfstar-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/halfstar-{spark.sparkContext.applicationId}/{prefix}-{uuid.uuid4().hex}"


def resolve_output_dir(spark: SparkSession, output_dir: str | None) -> str:
    """Return ``output_dir``, defaulting to a new scratch path."""
    return output_dir or new_scratch_path(spark, "output")


def checkpoint(rows: DataFrame) -> DataFrame:
    """Materialise a DataFrame in the checkpoint directory and truncate its lineage.

    Upstream shuffle files are cleaned up immediately rather than at a later garbage collection, so that they do
    not accumulate on disk over the course of a job.
    """
    spark = rows.sparkSession
    get_checkpoint_dir(spark)
    checkpointed_df = rows.checkpoint()
    rows.rdd.cleanShuffleDependencies(blocking=True)
    plan = checkpointed_df._jdf.queryExecution().analyzed()
    if plan.stats().sizeInBytes() < MAX_PLAUSIBLE_BYTES:
        return checkpointed_df
    return DataFrame(
        spark._jsparkSession.internalCreateDataFrame(plan.rdd(), plan.schema(), False),
        spark,
    )


def spill(rows: DataFrame) -> DataFrame:
    """Materialise a DataFrame as Parquet, which is smaller and faster to rescan than a checkpoint for large tables."""
    spark = rows.sparkSession
    path = new_scratch_path(spark, "spill")
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def create_literal_table(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame whose rows are embedded in the query plan as a local relation."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )

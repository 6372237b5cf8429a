import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from costloom.llm.frames import BROADCAST_SETTING, ddl_to_arrow_schema
from costloom.session import settings


@pytest.fixture
def table(spark, tmp_path_factory):
    """Factory that writes rows across three Parquet files and reads them back as a DataFrame."""

    def create_table(rows, schema):
        table_dir = tmp_path_factory.mktemp("table")
        arrow_schema = ddl_to_arrow_schema(schema)
        for part in range(3):
            records = [dict(zip(arrow_schema.names, row)) for row in rows[part::3]]
            pq.write_table(
                pa.Table.from_pylist(records, arrow_schema),
                table_dir / f"{part}.parquet",
            )
        return spark.read.schema(schema).parquet(str(table_dir))

    return create_table


@pytest.fixture
def documents(table):
    """Factory for document DataFrames with `doc_id`, `text` and optional extra columns."""
    return lambda rows, extra_ddl="": table(
        rows, "doc_id bigint, text string" + (extra_ddl and f", {extra_ddl}")
    )


@pytest.fixture
def as_on_a_cluster(spark):
    """Simulate cluster-scale input by disabling broadcast joins and using small Arrow batches."""
    overrides = {
        BROADCAST_SETTING: "-1",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.execution.arrow.maxRecordsPerBatch": "7",
    }
    with settings(spark, overrides):
        yield

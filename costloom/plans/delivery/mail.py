"""The persisted outbox that a mail service sends from. This module only queues messages.

Each message batch is one committed run in the MAIL log. Its files are written first and its OUTBOX table
becomes visible only on commit, so a queued message never references a missing file.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from costloom.runtime.runs import Run, Workspace
from costloom.runtime.scratch import frees_scratch

MAIL = "mail"
OUTBOX = "outbox"

# Short bodies are stored inline in `body`. Bodies that grow with the data are stored as a file at `body_location`.
_MESSAGE_SCHEMA = """
    tenant_id bigint, job_name string, message string, recipient string, subject string,
    body_type string, body string, body_location string,
    attachments array<struct<
        content: string, file_name: string, media_type: string, location: string, size_bytes: bigint, data_rows: bigint
    >>,
    errors string, run_log string
"""


@frees_scratch
def queue_once(
    workspace: Workspace, occasion: str, compose: Callable[[Run], DataFrame]
) -> Run:
    """Queue the messages returned by `compose`, using `occasion` as the idempotency key.

    Outbox columns missing from the messages are set to null.
    """
    log = workspace.log(MAIL)
    if existing_run := log.find(occasion):
        return existing_run
    run = log.begin(label=occasion)
    run.write(OUTBOX, compose(run).to(StructType.fromDDL(_MESSAGE_SCHEMA)))
    return run.commit()


def read_queued_messages(workspace: Workspace) -> DataFrame:
    messages = workspace.log(MAIL).read_all(OUTBOX)
    return (
        workspace.spark.createDataFrame([], _MESSAGE_SCHEMA)
        if messages is None
        else messages
    )

"""Merge corrected, voided and previously missing invoices into the sales table and star schema."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct

from tallyhouse import schemas
from tallyhouse.operators.joins import lookup_join
from tallyhouse.plans.increments import replace_invoices
from tallyhouse.sources.scratch import materialize
from tallyhouse.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


def merge_restatements(warehouse: Warehouse, restatements: DataFrame) -> int:
    """Upsert the sales of each restated invoice's latest revision, or delete them if it is voided.

    All restatement rows are kept in a log table, so the merge is idempotent and a revision that
    arrives after a higher one has no effect. Returns the number of new restatement rows.
    """
    with warehouse.change() as change:
        new_rows = restatements.select(*schemas.INVOICE_RESTATEMENTS.names).distinct()
        if schemas.RESTATEMENT_LOG in change:
            new_rows = new_rows.join(
                change.table(schemas.RESTATEMENT_LOG), "change_id", "left_anti"
            )
        new_rows = materialize(new_rows)
        new_row_count = new_rows.count()
        if new_row_count:
            change.append(schemas.RESTATEMENT_LOG, new_rows)
            invoices = materialize(new_rows.select("invoice").distinct())
            restatement_log = change.table(schemas.RESTATEMENT_LOG)
            history = lookup_join(restatement_log, invoices, ["invoice"], "left_semi")
            replace_invoices(change, invoices, get_latest_revision_lines(history))
    log.info("Merged %d new restatement rows", new_row_count)
    return new_row_count


def get_latest_revision_lines(history: DataFrame) -> DataFrame:
    """Return the lines of each invoice's highest revision, unless any of them is marked voided."""
    latest = materialize(
        history.groupBy("invoice")
        .agg(F.max(struct("revision", "voided")).alias("latest"))
        .where(~col("latest.voided"))
        .select("invoice", "latest.revision")
    )
    return lookup_join(history, latest, ["invoice", "revision"], "left_semi")

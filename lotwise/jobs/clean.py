"""Jobs that write and refresh the clean table."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql.functions import explode

from lotwise.cleaning.chain import Cleaning
from lotwise.cleaning.releases import compare_sales
from lotwise.cleaning.screening import rejected_lots
from lotwise.runtime.scratch import stage
from lotwise.settings import CleaningRules
from lotwise.warehouse import Warehouse

log = logging.getLogger(__name__)

FUNNEL_REPORT = "cleaning_funnel"
REJECTED_LOTS = "rejected_lots"


def clean(
    lots: DataFrame,
    warehouse: Warehouse,
    rules: CleaningRules = CleaningRules(),
    exact: bool = True,
) -> None:
    """Write the clean table and report the lot counts before and after each step."""
    cleaning = Cleaning(lots.drop("published_at"), rules, exact)
    warehouse.clean.replace(cleaning.sales())
    steps = cleaning.funnel(warehouse.clean.read().count()).collect()
    for step in steps:
        log.info(
            "Cleaning step %-10s %d -> %d lots", step.step, step.n_before, step.n_after
        )
    warehouse.report(FUNNEL_REPORT).publish(
        {"steps": [step.asDict() for step in steps]}
    )


def store_rejected_lots(
    lots: DataFrame, warehouse: Warehouse, rules: CleaningRules = CleaningRules()
) -> None:
    """Write the lots rejected by row-level validation, with the failed rule, for inspection."""
    warehouse.table(REJECTED_LOTS).replace(rejected_lots(lots, rules))


def refresh(
    lots: DataFrame, warehouse: Warehouse, rules: CleaningRules = CleaningRules()
) -> DataFrame:
    """Refresh the clean table from updated raw lots and return the sales that changed.

    A revision shifts its department's trim bounds, which can add or remove unrevised sales too,
    so all lots are reprocessed. Only the year partitions that changed are overwritten.
    """
    table = warehouse.clean
    old_df = table.read()
    new_df = stage(Cleaning(lots.drop("published_at"), rules).sales())
    diff_df = stage(
        compare_sales(old_df, new_df).selectExpr(
            "id_mutation",
            "change_kind",
            "old.prix_m2 AS old_prix_m2",
            "new.prix_m2 AS new_prix_m2",
            "array(coalesce(old, new).annee_source, coalesce(new, old).annee_source) AS years",
        )
    )
    changed_years = table.partitions_of(
        diff_df.select(explode("years").alias("annee_source"))
    )
    if changed_years:
        table.replace_partitions(table.within(new_df, changed_years), changed_years)
    log.info("Clean table refreshed in the source years %s", changed_years)
    changes_df = diff_df.where(
        "id_mutation IS NOT NULL AND change_kind != 'renumbered'"
    )
    return changes_df.drop("years")

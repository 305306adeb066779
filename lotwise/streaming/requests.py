"""Streaming queries for estimate requests. Retries are deduplicated however late they arrive."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from lotwise.features.encodings import TargetEncodings
from lotwise.features.income import with_commune_income
from lotwise.features.zones import Zones
from lotwise.model.estimates import score_requests, normalise_requests
from lotwise.model.price_model import PriceModel
from lotwise.operators.lookup import Lookup
from lotwise.sources.increments import filter_new_rows
from lotwise.streaming.runner import start
from lotwise.warehouse import Warehouse

ENRICHED_REQUESTS_TABLE = "enriched_requests"
RESPONSES_TABLE = "answers"


def enrich_requests(
    requests: DataFrame,
    warehouse: Warehouse,
    zones: Zones,
    incomes: Lookup,
    encodings: TargetEncodings,
    every: str | None = None,
) -> StreamingQuery:
    """Append the valid requests, enriched with zone, commune income and location encodings."""

    def enrich(normalised_df: DataFrame) -> DataFrame:
        valid_df = normalised_df.where("valid").drop("valid")
        return encodings.apply(with_commune_income(zones.assign(valid_df), incomes))

    return _start_deduplicated_request_stream(
        requests, enrich, warehouse, ENRICHED_REQUESTS_TABLE, every
    )


def answer_requests(
    requests: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Score each request with the model loaded at stream start and append the response."""
    model = PriceModel.load(warehouse.model)
    return _start_deduplicated_request_stream(
        requests,
        lambda df: score_requests(df, model),
        warehouse,
        RESPONSES_TABLE,
        every,
    )


def _start_deduplicated_request_stream(
    requests: DataFrame,
    transform: Callable[[DataFrame], DataFrame],
    warehouse: Warehouse,
    table_name: str,
    every: str | None,
) -> StreamingQuery:
    table = warehouse.table(table_name)
    return start(
        normalise_requests(requests),
        lambda batch_df, _: table.append(
            transform(filter_new_rows(batch_df, table, "request_id"))
        ),
        [table],
        warehouse.stream_checkpoint(table_name),
        every,
    )

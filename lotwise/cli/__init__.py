"""Entry point for the ``lotwise`` CLI."""

import logging
from collections.abc import Sequence

from pyspark.errors import AnalysisException

from lotwise.cli.arguments import build_parser
from lotwise.jobs.stages import StageFailedError
from lotwise.runtime.session import build_session
from lotwise.sources.yearly_files import NoYearLoadedError

log = logging.getLogger("lotwise")

# Errors with actionable messages, which are logged without a traceback.
_USER_ERRORS = (
    AnalysisException,
    FileNotFoundError,
    NoYearLoadedError,
    StageFailedError,
    ValueError,
)


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    log.setLevel(logging.INFO)
    spark = build_session(f"lotwise {args.command}", args.master)
    try:
        result = args.run(spark, args)
    except _USER_ERRORS as error:
        log.error("%s", error)
        return 1
    if result is not None and args.output:
        result.write.parquet(args.output)
    elif result is not None:
        result.show(args.rows, truncate=False)
    return 0

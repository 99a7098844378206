"""Command-line interface with one subcommand per job.

The exit code is 0 on success, 1 if the job failed or rejected some of its input, and 2 if the arguments or settings
were invalid, in which case no data has been read or written.
"""

import logging
from collections.abc import Sequence
from datetime import datetime

from orderloom.cli.arguments import parse
from orderloom.cli.commands import Run
from orderloom.session import build_session

log = logging.getLogger(__name__)


def main(argv: Sequence[str] | None = None) -> int:
    options = parse(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("orderloom").setLevel(logging.INFO)
    start_time = datetime.now()
    try:
        has_rejected_input = options.job(Run(build_session(), options))
    except Exception:
        log.exception("the job failed")
        return 1
    log.info("the job took %s", datetime.now() - start_time)
    return 1 if has_rejected_input else 0

"""Command line: stream landed shop files into the sales store.

``python -m tillroll.streaming LANDING_DIR STORE_DIR CHECKPOINT_DIR [INTERVAL]``

Without INTERVAL the job ingests everything that has landed and stops;
with one (for example ``"5 minutes"``) it keeps running and takes new files
on that schedule. At most 60 files are taken per trigger, and a restart
resumes from the checkpoint without taking any file twice.
"""

from __future__ import annotations

import sys

from tillroll.session import build_session
from tillroll.streaming.ingest import start_ingest
from tillroll.streaming.sources import landed_csv_stream


def main(args: list[str] | None = None) -> int:
    args = list(sys.argv[1:] if args is None else args)
    if len(args) not in (3, 4):
        print(__doc__, file=sys.stderr)
        return 1
    landing, store, checkpoint = args[:3]
    interval = args[3] if len(args) == 4 else None
    spark = build_session(app_name="tillroll-ingest")
    query = start_ingest(landed_csv_stream(spark, landing), store, checkpoint, interval=interval,
                         query_name="tillroll_ingest")
    query.awaitTermination()
    spark.stop()
    return 0


if __name__ == "__main__":
    sys.exit(main())

"""Command line: start the alert job or the summary job on a Kafka topic or a folder of record files.

    python -m trapscore.streaming alerts --brokers HOST:PORT --input scores --output alerts --checkpoint DIR
    python -m trapscore.streaming summaries --input DIR --output DIR --checkpoint DIR --once

Without --brokers, input and output are folders. A restart with the same checkpoint
goes on with the next unread record.
"""

from __future__ import annotations

import argparse
import sys

from trapscore.__main__ import build_session_from_submit
from trapscore.operators.alerts import DEFAULT_THRESHOLD
from trapscore.session import build_session
from trapscore.sources.stream import file_record_stream, kafka_record_stream
from trapscore.streaming.alerts import start_alert_stream
from trapscore.streaming.summaries import start_publishing_summaries


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="trapscore.streaming", description=__doc__.splitlines()[0])
    parser.add_argument("job", choices=["alerts", "summaries"])
    parser.add_argument("--brokers", help="Kafka brokers; without them, input and output are folders")
    parser.add_argument("--input", required=True, help="topic or folder of raw scoring records")
    parser.add_argument("--output", required=True, help="topic or folder for the messages")
    parser.add_argument("--checkpoint", required=True, help="shared folder for the job's progress and state")
    parser.add_argument("--threshold", type=float, default=DEFAULT_THRESHOLD, help="alerts: probability below which to alert")
    parser.add_argument("--audit", help="alerts: folder for the outcome of every record")
    parser.add_argument("--quarantine", help="alerts: folder for invalid records")
    parser.add_argument("--window-minutes", type=int, default=1, help="summaries: length of a window")
    parser.add_argument("--max-per-trigger", type=int, help="most offsets (Kafka) or files in one micro-batch")
    parser.add_argument("--interval", help="time between micro-batches, such as '10 seconds'")
    parser.add_argument("--once", action="store_true", help="stop when the records present at the start are read")
    parser.add_argument("--master", help="Spark master; default: from spark-submit")
    args = parser.parse_args(argv)

    spark = build_session(args.master) if args.master else build_session_from_submit()
    if args.brokers:
        records = kafka_record_stream(spark, args.brokers, args.input, max_offsets_per_trigger=args.max_per_trigger)
    else:
        records = file_record_stream(spark, args.input, args.max_per_trigger)
    target = {"sink": None if args.brokers else args.output, "kafka_brokers": args.brokers,
              "topic": args.output if args.brokers else None, "checkpoint": args.checkpoint,
              "available_now": args.once, "processing_time": None if args.once else args.interval}
    if args.job == "alerts":
        query = start_alert_stream(records, threshold=args.threshold, audit=args.audit,
                                   quarantine=args.quarantine, **target)
    else:
        query = start_publishing_summaries(records, window_minutes=args.window_minutes, **target)
    query.awaitTermination()
    return 0


if __name__ == "__main__":
    sys.exit(main())

"""Command line: ingest a folder, then report statistics as documents arrive.

    python -m scriptorium ingest  --input file:/srv/inbox --out /shared/run [--live]
    python -m scriptorium report  --topic /shared/run/topic --out /shared/run/stats [--live]
    python -m scriptorium run     --input file:/srv/inbox --out /shared/run [--live]
    python -m scriptorium archive --input file:/srv/inbox --out /shared/run [--live]

``ingest`` extracts every eligible file directly in ``--input`` and writes the
text dump (``OUT/dump``) and the topic (``OUT/topic``, or Kafka with
``--bootstrap-servers``).  ``report`` reads the topic as a stream and prints
the report for each micro-batch.  ``run`` does both.  ``archive`` also takes subfolders, and
keeps the newest record of every file in ``OUT/archive``; run again, it goes on where it stopped.  ``--live`` keeps them
running with a one-second trigger until stopped; otherwise they process what is
there and exit.  Live ingest watches the folder and writes under ``OUT/live``.
"""

from __future__ import annotations

import argparse

from scriptorium.plans.ingest import ingest_files, stream_ingest
from scriptorium.session import build_session
from scriptorium.sources.files import make_folder, read_directory
from scriptorium.streaming.archive import folder_to_archive
from scriptorium.streaming.topic import stream_document_statistics

LIVE = {"processingTime": "1 second"}


def _ingest(spark, args) -> None:
    files = read_directory(spark, args.input, direct_only=True)
    recs = ingest_files(files, args.input, f"{args.out}/dump", f"{args.out}/topic",
                        bootstrap_servers=args.bootstrap_servers)
    failed = recs.where("error IS NOT NULL")
    print(f"ingested {recs.count() - failed.count()} documents, {failed.count()} failed")
    failed.select("path", "error").show(20, truncate=False)


def _report(spark, args, topic: str, out: str) -> None:
    stream_document_statistics(spark, topic, f"{out}/stats", f"{out}/checkpoint", trigger=LIVE if args.live else None,
                               report=True, bootstrap_servers=args.bootstrap_servers, wait=not args.live)


def _watch(spark, args, out: str) -> None:
    # The report can start before the first file arrives.
    make_folder(spark, f"{out}/topic")
    stream_ingest(spark, None, args.input, out, f"{out}/ingest-checkpoint", trigger=LIVE,
                  bootstrap_servers=args.bootstrap_servers, wait=False)


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="scriptorium")
    parser.add_argument("command", choices=["ingest", "report", "run", "archive"])
    parser.add_argument("--input", help="folder URI to ingest")
    parser.add_argument("--topic", help="topic folder to report on (report)")
    parser.add_argument("--out", required=True, help="output folder on shared storage")
    parser.add_argument("--master", default=None)
    parser.add_argument("--bootstrap-servers", default=None)
    parser.add_argument("--live", action="store_true")
    parser.add_argument("--shuffle-partitions", type=int, default=None,
                        help="shuffle and streaming-state partitions; a checkpoint keeps the "
                             "number it started with")
    args = parser.parse_args(argv)
    spark = build_session(args.master, shuffle_partitions=args.shuffle_partitions,
                          **{"spark.checkpoint.dir": f"{args.out}/spark-checkpoints"})
    spark.sparkContext.setLogLevel("ERROR")
    if args.command == "archive":
        folder_to_archive(spark, args.input, args.out, trigger=LIVE if args.live else None,
                          bootstrap_servers=args.bootstrap_servers, wait=not args.live)
    watching = args.live and args.command in ("ingest", "run")
    out = f"{args.out}/live" if watching else args.out
    if watching:
        _watch(spark, args, out)
    elif args.command in ("ingest", "run"):
        _ingest(spark, args)
    if args.command in ("report", "run"):
        _report(spark, args, args.topic or f"{out}/topic", out)
    if args.live:
        spark.streams.awaitAnyTermination()
    spark.stop()


if __name__ == "__main__":
    main()

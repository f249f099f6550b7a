"""Command line for the batch and streaming jobs.

Run with ``spark-submit`` (or ``python -m polarity``); the session takes its
master and resources from the submit command.  Every job reads its inputs
from the given paths and writes its outputs under ``--output``, which must
not exist yet:

    python -m polarity pseudo-label --raw RAW --output OUT
    python -m polarity cluster-words --labelled LAB --output OUT
    python -m polarity classify --labelled LAB --label label --output OUT
    python -m polarity cluster-then-classify --raw RAW --output OUT
    python -m polarity cross-evaluate --labelled LAB --pseudo OUT/pseudo_labels --output OUT2
    python -m polarity validate-labelled --labelled LAB --output OUT
    python -m polarity ingest-feed --feed FEED --output OUT
    python -m polarity score-tweets --model OUT/model --raw RAW --output OUT3
    python -m polarity tune --labelled LAB --output OUT
    python -m polarity stream-ingest --landing DIR --output OUT [--kafka-bootstrap HOST --topic T]
    python -m polarity stream-score --model OUT/model --landing DIR --output OUT4

The other streaming jobs are ``stream-clean``, ``stream-assign`` (with the
model of ``pseudo-label``) and ``stream-hourly``.  They go on where they
stopped, so their output may exist.

Outputs: ``pseudo_labels`` (JSON Lines, at most two files), ``rows`` or
``predictions`` (Parquet), ``model`` (a saved model with its feature
settings), and ``confusion``, ``per_label``, ``summary`` (JSON) for
classification jobs.
"""

from __future__ import annotations

import argparse
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from polarity.operators import datasets as D
from polarity.plans import jobs
from polarity.plans.queries import PSEUDO_LABEL_SCHEMA
from polarity.sources import feed as feed_source
from polarity.sources.files import read_json, write_json
from polarity.sources.tables import spread
from polarity.streaming import feed as stream

STREAMS = {
    "stream-ingest": "parse the topic into typed rows and a quarantine",
    "stream-clean": "clean the posts of the topic",
    "stream-score": "predict the sentiment of the topic's posts",
    "stream-assign": "assign the topic's posts to clusters",
    "stream-hourly": "keep hourly counts of the predicted sentiment",
}


def _write_report(report: jobs.Report, out: str) -> None:
    report.scored.write.mode("error").parquet(f"{out}/predictions")
    # The metrics read what was written instead of scoring the rows again.
    report = replace(report, scored=report.scored.sparkSession.read.parquet(f"{out}/predictions"))
    report.confusion.coalesce(1).write.mode("error").json(f"{out}/confusion")
    report.per_label.coalesce(1).write.mode("error").json(f"{out}/per_label")
    report.summary.coalesce(1).write.mode("error").json(f"{out}/summary")
    report.model.save(f"{out}/model")


def _parquet(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path)


def run(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="polarity", description=__doc__.split("\n\n")[0])
    sub = parser.add_subparsers(dest="job", required=True)

    p = sub.add_parser("pseudo-label", help="cluster cleaned raw posts into pseudo-labels")
    p.add_argument("--raw", required=True)
    p.add_argument("--output", required=True)
    p.add_argument("--files", type=int, default=2)
    p.add_argument("--clusters", type=int, default=3)

    p = sub.add_parser("cluster-words", help="cluster labelled posts by hashed words")
    p.add_argument("--labelled", required=True)
    p.add_argument("--output", required=True)

    p = sub.add_parser("classify", help="keyed hold-out evaluation on one label column")
    p.add_argument("--labelled", required=True)
    p.add_argument("--label", default="label")
    p.add_argument("--features", type=int, default=10000)
    p.add_argument("--train-weight", type=float, default=0.7)
    p.add_argument("--output", required=True)

    p = sub.add_parser("cluster-then-classify", help="learn pseudo-label clusters from words")
    p.add_argument("--clusters", type=int, default=3)
    p.add_argument("--raw", required=True)
    p.add_argument("--output", required=True)

    p = sub.add_parser("cross-evaluate", help="score pseudo-labelled posts with a sentiment model")
    p.add_argument("--labelled", required=True)
    p.add_argument("--pseudo", required=True, help="folder written by pseudo-label")
    p.add_argument("--label", default="label")
    p.add_argument("--output", required=True)

    p = sub.add_parser("validate-labelled", help="quarantine unusable labelled rows")
    p.add_argument("--labelled", required=True)
    p.add_argument("--output", required=True)

    p = sub.add_parser("ingest-feed", help="parse a table of messages; quarantine the bad ones")
    p.add_argument("--feed", required=True)
    p.add_argument("--output", required=True)

    p = sub.add_parser("score-tweets", help="score raw posts with a saved sentiment model")
    p.add_argument("--model", required=True)
    p.add_argument("--raw", required=True)
    p.add_argument("--output", required=True)

    p = sub.add_parser("tune", help="find the best penalty by cross-validation and save the model refitted with it")
    p.add_argument("--labelled", required=True)
    p.add_argument("--label", default="label")
    p.add_argument("--output", required=True)

    for job, text in STREAMS.items():
        p = sub.add_parser(job, help=text)
        p.add_argument("--landing", help="folder where Parquet message files land")
        p.add_argument("--kafka-bootstrap")
        p.add_argument("--topic")
        p.add_argument("--output", required=True)
        p.add_argument("--once", action="store_true", help="process what is there, then stop")
        if job not in ("stream-ingest", "stream-clean"):
            p.add_argument("--model", required=True)

    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName(f"polarity-{args.job}").getOrCreate()
    out = args.output.rstrip("/")

    if args.job == "pseudo-label":
        pseudo = jobs.pseudo_label(spread(_parquet(spark, args.raw)), k=args.clusters)
        D.row_counts(_parquet(spark, args.raw)).coalesce(1).write.mode("error").json(f"{out}/row_counts")
        write_json(pseudo.rows, f"{out}/pseudo_labels", files=args.files)
        pseudo.model.save(f"{out}/model")
        pseudo.release()
    elif args.job == "cluster-words":
        fit = jobs.cluster_words(spread(_parquet(spark, args.labelled)))
        fit.rows.select("id", "label", "cluster").write.mode("error").parquet(f"{out}/rows")
        fit.model.save(f"{out}/model")
        fit.release()
    elif args.job == "classify":
        lab = spread(_parquet(spark, args.labelled))
        D.validate_labelled(lab, labels=(args.label,)).write.mode("error").parquet(f"{out}/rejected")
        report = jobs.classify_holdout(lab, label=args.label, n=args.features, train_weight=args.train_weight)
        _write_report(report, out)
    elif args.job == "cluster-then-classify":
        _write_report(jobs.cluster_then_classify(spread(_parquet(spark, args.raw)), k=args.clusters), out)
    elif args.job == "cross-evaluate":
        pseudo_rows = read_json(spark, args.pseudo, PSEUDO_LABEL_SCHEMA)
        report = jobs.cross_evaluate(spread(_parquet(spark, args.labelled)), pseudo_rows, label=args.label)
        _write_report(report, out)
    elif args.job == "validate-labelled":
        D.validate_labelled(_parquet(spark, args.labelled)).write.mode("error").parquet(f"{out}/rejected")
    elif args.job == "ingest-feed":
        parsed = feed_source.parse_messages(_parquet(spark, args.feed))
        feed_source.valid_messages(parsed).write.mode("error").parquet(f"{out}/posts")
        feed_source.quarantined_messages(parsed).write.mode("error").parquet(f"{out}/quarantine")
    elif args.job == "score-tweets":
        from polarity.operators.models import SentimentModel

        model = SentimentModel.load(spark, args.model)
        if model.spec.mode == "raw":
            model = model.on_raw_text()
        raw = D.valid_rows(spread(_parquet(spark, args.raw)))
        model.predict(raw.select(*jobs.RAW_KEYS, "tweets")).select(*jobs.RAW_KEYS, "prediction") \
            .write.mode("error").parquet(f"{out}/predictions")
    elif args.job == "tune":
        tuning = jobs.tune_classifier(_parquet(spark, args.labelled), label=args.label)
        tuning.scored.write.mode("error").parquet(f"{out}/predictions")
        spark.createDataFrame(sorted(tuning.accuracy.items()), "penalty double, accuracy double") \
            .coalesce(1).write.mode("error").json(f"{out}/accuracy")
        tuning.model.save(f"{out}/model")
    elif args.job in STREAMS:
        _stream(spark, args, out).awaitTermination()


def _stream(spark: SparkSession, args: argparse.Namespace, out: str) -> StreamingQuery:
    kafka = None
    if args.kafka_bootstrap:
        kafka = {"kafka.bootstrap.servers": args.kafka_bootstrap, "subscribe": args.topic,
                 "startingOffsets": "earliest"}
    source, checkpoint = stream.feed_stream(spark, args.landing, kafka=kafka), f"{out}/checkpoint"
    if args.job == "stream-ingest":
        return stream.ingest(source, f"{out}/posts", f"{out}/quarantine", checkpoint, args.once)
    if args.job == "stream-clean":
        return stream.clean(source, f"{out}/posts", checkpoint, args.once)
    if args.job == "stream-assign":
        return stream.assign(source, args.model, f"{out}/clusters", checkpoint, args.once)
    start, table = (stream.score, "predictions") if args.job == "stream-score" else (stream.hourly_sentiment, "hours")
    return start(source, args.model, f"{out}/{table}", checkpoint, args.once)


if __name__ == "__main__":
    run()

"""Which songs will newly reach each market, learned from how songs have travelled so far."""

from __future__ import annotations

import logging

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartrank.functions.scalars import exp_decay
from chartrank.operators.arrivals import arrival_weights, best_candidates, song_travels
from chartrank.operators.chart import SONG
from chartrank.operators.common import materialize
from chartrank.operators.geo import market_points, reference_distances
from chartrank.session import fresh_dir
from chartrank.sources.tables import market_chart, read_table

log = logging.getLogger(__name__)


def predict_market_arrivals(spark: SparkSession, data_dir: str, days: int = 90, k: int = 10,
                            report_dir: str | None = None) -> DataFrame:
    """For each market, the ``k`` songs likeliest to chart there for the first time within the last ``days`` days.

    The forecast is made as of ``days`` days before the chart ends, so that it can be checked: ``arrived`` tells
    whether the song came. It learns from the arrivals in the ``days`` days before that date and sees no later row. A one-row
    report compares it with naming the songs that charted in the most markets.
    """
    markets = read_table(spark, data_dir, "markets")
    chart = (market_chart(spark, data_dir).join(F.broadcast(market_points(markets).select("region")), "region", "left_semi")
             .select("region", *SONG, "date"))
    last = chart.agg(F.max("date")).first()[0]
    cutoff, before = F.date_sub(F.lit(last), days), F.date_sub(F.lit(last), 2 * days)
    period = F.when(F.col("date") <= before, 0).when(F.col("date") <= cutoff, 1).otherwise(2)
    seen = materialize(chart.groupBy("region", *SONG, period.alias("period")).agg(
        F.count(F.lit(1)).alias("n_rows"), F.max("date").alias("last_date")))
    # A number for each charted market, and how near these are to each other: bounded by the markets table.
    regions = sorted(r.region for r in seen.select("region").distinct().collect())
    numbers = spark.createDataFrame(list(enumerate(regions)), "place int, region string")
    km = reference_distances(numbers, markets).join(F.broadcast(numbers), "region").join(
        F.broadcast(numbers.select(F.col("place").alias("to"), F.col("region").alias("ref_country"))), "ref_country")
    pairs = km.select("place", "to", exp_decay(F.col("km")).alias("near")).toArrow()
    matrix = np.zeros((len(regions), len(regions)))
    matrix[pairs["place"].to_numpy(), pairs["to"].to_numpy()] = pairs["near"].to_numpy()
    near = spark.sparkContext.broadcast(matrix)
    named = seen.filter(F.col("artist").isNotNull() & F.col("track_name").isNotNull()).join(F.broadcast(numbers), "region")
    weights = arrival_weights(song_travels(named, 0, before), near)
    best = materialize(best_candidates(song_travels(named, 1, cutoff), near, weights, k))
    predicted = best.filter("by = 'score'").join(F.broadcast(numbers), "place").select(
        F.col("region").alias("ref_country"), "rank", "artist", F.col("track_name").alias("song"), "arrived")
    report = best.agg(F.count_if(F.expr("by = 'score' AND arrived")).alias("n_arrived"),
                      F.count_if(F.expr("by = 'reach' AND arrived")).alias("n_arrived_of_widest_spread"))
    path = report_dir or fresh_dir(spark, "arrivals_report")
    report.write.mode("overwrite").json(path)
    log.info("arrivals: %s", spark.read.json(path).first())
    return predicted

"""CNN training examples, encoded once and persisted for reuse across epochs and trials."""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    explode,
    isnull,
    least,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from tonegauge.errors import DataQualityError
from tonegauge.functions.arrays import last_elements
from tonegauge.functions.tokens import sequence_tokens
from tonegauge.models.settings import CnnSettings, Sharding
from tonegauge.operators.lookup import TokenLookup
from tonegauge.operators.sequences import fit_vocabulary, build_id_lookup
from tonegauge.operators.splits import TRAIN, VALIDATION, filter_train_validation
from tonegauge.sources.tables import write_once
from tonegauge.sources.workspace import materialize

_VOCABULARY = "term string, term_id int, occurrences bigint"
_EXAMPLES = "term_ids array<int>, label double, copies bigint, split string, wave int"


@dataclass(frozen=True)
class Examples:
    """Deduplicated (``term_ids``, ``label``) pairs, with occurrence counts in ``copies``.

    Boilerplate comments make up much of the data, so deduplication shrinks it and removes skew.
    """

    table: DataFrame
    vocabulary: DataFrame
    ids: TokenLookup
    word_ids: int
    train_rows: int
    validation_rows: int
    mean_label: float
    sharding: Sharding
    waves: int

    @property
    def shards(self) -> int:
        """The number of shards per wave."""
        return self.sharding.shards(math.ceil(self.train_rows / self.waves))

    def shards_of(self, wave: int, epoch: int) -> DataFrame:
        """Return a wave's training examples, with one sorted partition per ``shard``.

        Shard assignments are reshuffled each epoch.
        """
        wave_df = self.table.filter((col("split") == TRAIN) & (col("wave") == wave))
        sharded_df = distribute_round_robin(
            wave_df.drop("split", "wave"), self.shards, "shard", salt=epoch
        )
        return sharded_df.repartitionById(self.shards, "shard").sortWithinPartitions(
            "term_ids", "label"
        )

    @cached_property
    def validation(self) -> DataFrame:
        """The materialized validation set, repartitioned because it is small but compute-heavy."""
        validation_df = self.table.filter(col("split") == VALIDATION)
        num_partitions = self.sharding.shards(self.validation_rows)
        return materialize(
            validation_df.repartition(num_partitions, "term_ids", "label")
        )


def store_examples(
    responses: DataFrame,
    text_col: str,
    label_col: str,
    settings: CnnSettings,
    sharding: Sharding,
    folder: str,
) -> Examples:
    """Fit the vocabulary on the non-test ``responses``, encode them and persist both tables.

    Tables completed by an earlier run in ``folder`` are reused, including their wave assignments.
    """
    spark = responses.sparkSession
    labelled_df = filter_train_validation(responses).select(
        "split", text_col, col(label_col).cast("double").alias("label")
    )
    stored_vocabulary = write_once(
        spark,
        f"{folder}/vocabulary",
        _VOCABULARY,
        lambda: fit_vocabulary(labelled_df, text_col, settings.vocabulary_size),
    )
    # Collect the vocabulary so the fitted model does not depend on the folder.
    # This is safe because the settings cap its size.
    arrow_vocabulary = stored_vocabulary.toArrow()
    vocabulary = spark.createDataFrame(arrow_vocabulary)
    id_lookup = build_id_lookup(vocabulary)
    is_train = col("split") == TRAIN
    copies = col("copies")

    def encode_examples() -> DataFrame:
        num_waves = sharding.waves(labelled_df.filter(is_train).count())
        deduplicated_df = (
            with_sequences(labelled_df, id_lookup, text_col, settings.sequence_length)
            .groupBy("split", "term_ids", "label")
            .agg(count("*").alias("copies"))
        )
        distributed_df = distribute_round_robin(
            deduplicated_df, num_waves, "wave", salt=0
        )
        return (
            distributed_df.hint("rebalance", "split", "wave")
            if num_waves > 1
            else distributed_df
        )

    examples_df = write_once(
        spark, f"{folder}/examples", _EXAMPLES, encode_examples, ["split", "wave"]
    )
    totals = examples_df.agg(
        F.sum(when(is_train, copies)).alias("train_rows"),
        F.sum(when(~is_train, copies)).alias("validation_rows"),
        F.sum(when(is_train, copies * col("label"))).alias("label_sum"),
        count_if(isnull("label")).alias("unlabelled"),
        F.max("wave").alias("last_wave"),
    ).first()
    if not totals.train_rows:
        raise DataQualityError("there are no train rows")
    if totals.unlabelled:
        raise DataQualityError(f"some rows have no {label_col}")
    return Examples(
        examples_df,
        vocabulary,
        id_lookup,
        word_ids=len(arrow_vocabulary) + 1,
        train_rows=totals.train_rows,
        validation_rows=totals.validation_rows or 0,
        mean_label=totals.label_sum / totals.train_rows,
        sharding=sharding,
        waves=totals.last_wave + 1,
    )


def with_sequences(
    df: DataFrame,
    id_lookup: TokenLookup,
    text_col: str,
    length: int,
    output_col: str = "term_ids",
) -> DataFrame:
    """Add the ids of the last ``length`` in-vocabulary tokens of each text, without padding."""
    return (
        id_lookup.map_tokens(df, sequence_tokens(col(text_col)), output_col)
        .withColumn(output_col, coalesce(array_compact(output_col), array()))
        .withColumn(output_col, last_elements(col(output_col), length))
    )


def distribute_round_robin(
    examples_df: DataFrame, num_buckets: int, output_col: str, salt: int
) -> DataFrame:
    """Distribute each example's ``copies`` round-robin across ``num_buckets`` buckets.

    A salted hash picks the starting bucket. Frequent examples are spread evenly to avoid skew.
    """
    copies, offset = col("copies"), col("_turn")
    start_bucket = pmod(xxhash64(lit(salt), "term_ids", "label"), num_buckets)
    offsets = sequence(lit(0), least(copies, lit(num_buckets)) - 1)
    return (
        examples_df.withColumn("_turn", explode(offsets))
        .withColumn(output_col, ((start_bucket + offset) % num_buckets).cast("int"))
        .withColumn("copies", ceil((copies - offset) / num_buckets))
        .drop("_turn")
    )

"""Text CNN inference, and model persistence as an embeddings table and a filters table."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.ml import Model
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_size,
    arrow_udf,
    coalesce,
    col,
    count_if,
    octet_length,
)

from tonegauge.columns import TEXT_COL
from tonegauge.errors import DataQualityError
from tonegauge.functions.arrays import last_elements
from tonegauge.functions.ratings import prediction_to_rating
from tonegauge.functions.tokens import sequence_tokens
from tonegauge.limits import MAX_BROADCAST_BYTES, MAX_FILTER_WEIGHTS
from tonegauge.models.convolution import FilterBank, make_windows, predict
from tonegauge.models.descent import layer_rows, layer_views
from tonegauge.models.epochs import Network
from tonegauge.models.examples import Examples, with_sequences
from tonegauge.operators.lookup import TokenLookup
from tonegauge.operators.sequences import SEQUENCE_LENGTH, build_id_lookup
from tonegauge.sources.inputs import Inputs
from tonegauge.sources.schemas import CNN_EMBEDDINGS, CNN_FILTERS
from tonegauge.sources.tables import (
    DEFAULT_FORMAT,
    overwrite_tables,
    create_small_dataframe,
)

NETWORK_TABLES = ("cnn_embeddings", "cnn_filters")
PADDING_TERM = ""


class TextCnnModel(Model):
    """Adds the network's unclipped ``prediction`` for a text column.

    Tokens are mapped to ids in the JVM. Only the ids are sent to Python, and no shuffle is needed.
    """

    def __init__(
        self,
        vocabulary: DataFrame,
        embedding: np.ndarray,
        banks: Sequence[FilterBank],
        length: int = SEQUENCE_LENGTH,
        text: str = TEXT_COL,
        ids: TokenLookup | None = None,
    ) -> None:
        super().__init__()
        self._vocabulary = vocabulary
        self._ids = ids or build_id_lookup(vocabulary)
        self._embedding = embedding
        self._banks = list(banks)
        self._length, self._text = length, text
        sc = vocabulary.sparkSession.sparkContext
        self._shared = sc.broadcast((embedding, [tuple(bank) for bank in banks]))
        self._score = _id_scorer(self._shared, length)

    @classmethod
    def of(
        cls, network: Network, examples: Examples, text: str = TEXT_COL
    ) -> TextCnnModel:
        """Build a model from the network's current weights."""
        settings = network.settings
        banks, intercept = layer_views(network.weights, settings)
        # Represent the intercept as a filter with a constant activation of 1.
        intercept_bank = FilterBank(
            np.zeros((1, 1, settings.embedding_dim)), np.ones(1), intercept
        )
        embedding = network.weights[: -layer_rows(settings)]
        length = settings.sequence_length
        return cls(
            examples.vocabulary,
            embedding,
            [*banks, intercept_bank],
            length,
            text,
            examples.ids,
        )

    def predict(self, term_ids: Column) -> Column:
        """Return the prediction for an unpadded sequence of term ids."""
        return self._score(term_ids)

    def close(self) -> None:
        """Destroy the broadcast weights. The model cannot predict afterwards."""
        self._shared.destroy()

    def save(self, folder: str, **extra_tables: DataFrame) -> None:
        """Atomically overwrite the ``NETWORK_TABLES`` and any ``extra_tables`` in ``folder``."""
        spark = self._vocabulary.sparkSession
        terms = self._vocabulary.toArrow().sort_by("term_id")["term"].to_pylist()
        embedding_rows = list(zip([PADDING_TERM, *terms], self._embedding, strict=True))
        embeddings_df = create_small_dataframe(spark, embedding_rows, CNN_EMBEDDINGS)
        _save_network(embeddings_df, self._banks, folder, extra_tables)

    def with_prediction(self, df: DataFrame, text: str, output_col: str) -> DataFrame:
        """Add the prediction for the ``text`` column as ``output_col``."""
        encoded_df = with_sequences(df, self._ids, text, self._length, "_ids")
        return encoded_df.withColumn(output_col, self.predict(col("_ids"))).drop("_ids")

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return self.with_prediction(dataset, self._text, "prediction")


class JoinedCnnModel(Model):
    """Variant of ``TextCnnModel`` that uses a join for embeddings too large to broadcast."""

    def __init__(
        self,
        embeddings_df: DataFrame,
        banks: Sequence[FilterBank],
        length: int,
        text: str,
    ) -> None:
        super().__init__()
        self._vectors = TokenLookup(embeddings_df, "term", col("embedding"))
        padding = embeddings_df.filter(col("term") == PADDING_TERM).first()["embedding"]
        self._score = _vector_scorer(
            embeddings_df.sparkSession, np.array(padding), banks, length
        )
        self._embeddings = embeddings_df
        self._banks = list(banks)
        self._length, self._text = length, text

    def save(self, folder: str, **extra_tables: DataFrame) -> None:
        """Atomically overwrite the ``NETWORK_TABLES`` and any ``extra_tables`` in ``folder``."""
        _save_network(self._embeddings, self._banks, folder, extra_tables)

    def with_prediction(self, df: DataFrame, text: str, output_col: str) -> DataFrame:
        """Add the prediction for the ``text`` column as ``output_col``."""
        embedded_df = self._vectors.map_tokens(
            df, sequence_tokens(col(text)), "_vectors"
        )
        compacted_df = embedded_df.withColumn(
            "_vectors", coalesce(array_compact("_vectors"), array())
        )
        sequence = last_elements(col("_vectors"), self._length)
        return compacted_df.withColumn(output_col, self._score(sequence)).drop(
            "_vectors"
        )

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return self.with_prediction(dataset, self._text, "prediction")


def with_network(inputs: Inputs, folder: str) -> Inputs:
    """Return a copy of ``inputs`` that reads the network tables from ``folder``."""
    model_inputs = Inputs(inputs.spark, folder)
    return inputs.replacing(
        **{name: model_inputs.location(name) for name in NETWORK_TABLES}
    )


def load_text_cnn(
    inputs: Inputs, length: int = SEQUENCE_LENGTH, text: str = TEXT_COL
) -> Model:
    """Load the model from a consistent snapshot of ``cnn_embeddings`` and ``cnn_filters``."""
    inputs = inputs.pinned(*NETWORK_TABLES)
    spark = inputs.spark
    embeddings_df = inputs.read("cnn_embeddings")
    vector_size = array_size("embedding")
    size_bytes, min_dim, dim, padding_count = embeddings_df.agg(
        F.sum(vector_size * 4 + octet_length("term")),
        F.min(vector_size),
        F.max(vector_size),
        count_if(col("term") == PADDING_TERM),
    ).first()
    if padding_count != 1 or min_dim != dim:
        raise DataQualityError("embeddings need one length and one padding row")
    banks = _load_banks(inputs.read("cnn_filters"), dim, length)
    if size_bytes > MAX_BROADCAST_BYTES.value(spark):
        return JoinedCnnModel(embeddings_df, banks, length, text)

    # The empty term sorts first, so the padding gets id 0.
    table = embeddings_df.toArrow().sort_by("term")
    vocabulary = pa.table(
        {"term": table["term"], "term_id": np.arange(len(table), dtype=np.int32)}
    )
    embedding = pc.list_flatten(table["embedding"]).to_numpy().reshape(len(table), dim)
    return TextCnnModel(
        spark.createDataFrame(vocabulary.slice(1)), embedding, banks, length, text
    )


def score_text_cnn(df: DataFrame, model: Model) -> DataFrame:
    """Add the model's ``prediction`` and the nearest integer ``rating``."""
    return model.transform(df).withColumn(
        "rating", prediction_to_rating(col("prediction"))
    )


def _save_network(
    embeddings_df: DataFrame,
    banks: Sequence[FilterBank],
    folder: str,
    extra_tables: Mapping[str, DataFrame],
) -> None:
    spark = embeddings_df.sparkSession
    filter_rows = [
        (
            f"bank{bank_idx}_{i:05d}",
            bank.width,
            bank.kernel[:, i].ravel().tolist(),
            bias,
            weight,
        )
        for bank_idx, bank in enumerate(banks)
        for i, (bias, weight) in enumerate(
            zip(bank.bias.tolist(), bank.out_weight.tolist())
        )
    ]
    weight_tables = dict(
        zip(
            NETWORK_TABLES,
            (embeddings_df, create_small_dataframe(spark, filter_rows, CNN_FILTERS)),
        )
    )
    builders = {
        f"{name}.{DEFAULT_FORMAT}": lambda table=table: table
        for name, table in {**extra_tables, **weight_tables}.items()
    }
    overwrite_tables(spark, builders, folder)


def _load_banks(filters_df: DataFrame, dim: int, length: int) -> list[FilterBank]:
    width = col("width")
    kernel_size = array_size("kernel")
    weight_count, invalid_count = filters_df.agg(
        F.sum(kernel_size),
        count_if(~width.between(1, length) | (kernel_size != width * dim)),
    ).first()
    if invalid_count:
        raise DataQualityError(
            f"{invalid_count} filters do not fit the embeddings or the sequence"
        )
    if (weight_count or 0) > MAX_FILTER_WEIGHTS.value(filters_df.sparkSession):
        raise DataQualityError(
            f"the filters hold {weight_count} weights; raise {MAX_FILTER_WEIGHTS.key}"
        )

    table = filters_df.toArrow().sort_by("filter_name")
    banks = []
    for bank_width in sorted(table["width"].unique().to_pylist()):
        bank = table.filter(pc.equal(table["width"], bank_width))
        kernel = (
            pc.list_flatten(bank["kernel"])
            .to_numpy()
            .reshape(len(bank), bank_width, dim)
        )
        bias = bank["bias"].to_numpy()
        out_weight = bank["out_weight"].to_numpy()
        banks.append(FilterBank(kernel.swapaxes(0, 1).copy(), bias, out_weight))
    return banks


def _id_scorer(broadcast_weights: Broadcast, length: int) -> Callable[[Column], Column]:
    @arrow_udf("double")
    def score_ids(sequences: pa.Array) -> pa.Array:
        return _score(
            sequences, sequences.flatten().to_numpy(), *broadcast_weights.value, length
        )

    return score_ids


def _vector_scorer(
    spark: SparkSession, padding: np.ndarray, banks: Sequence[FilterBank], length: int
) -> Callable[[Column], Column]:
    broadcast_banks = spark.sparkContext.broadcast([tuple(bank) for bank in banks])

    @arrow_udf("double")
    def score_vectors(sequences: pa.Array) -> pa.Array:
        values = np.concatenate([padding, sequences.flatten().flatten().to_numpy()])
        embedding = values.reshape(-1, len(padding))
        return _score(
            sequences,
            np.arange(1, len(embedding)),
            embedding,
            broadcast_banks.value,
            length,
        )

    return score_vectors


def _score(
    sequences: pa.Array,
    ids: np.ndarray,
    embedding: np.ndarray,
    banks: Sequence[tuple],
    length: int,
) -> pa.Array:
    banks = [FilterBank(*fields) for fields in banks]
    max_width = max((bank.width for bank in banks), default=1)
    windows = make_windows(ids, sequences.value_lengths().to_numpy(), max_width, length)
    return pa.array(predict(embedding, banks, windows))

"""Supervised embeddings for categorical columns."""

from dataclasses import dataclass

from pyspark.ml.classification import MultilayerPerceptronClassifier
from pyspark.ml.feature import CountVectorizerModel
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, array_repeat, coalesce, concat, explode, lit

from tabflow.functions.missing import nan_as_null
from tabflow.functions.names import ColumnNames, as_list, column
from tabflow.functions.text import lookup_value

MAX_NETWORK_INPUTS = 4096


@dataclass(frozen=True)
class CategoryEmbeddings:
    """Embeddings for low-cardinality columns, with missing values treated as their own category.

    A neural network is trained to predict the label from one-hot inputs. A category's embedding is the
    weight vector from its input to the first hidden layer (Guo and Berkhahn 2016).
    """

    vectors: dict[str, dict[str, list[float]]]
    width: int

    @classmethod
    def fit(
        cls,
        train: DataFrame,
        cols: ColumnNames,
        label: str,
        width: int = 4,
        iterations: int = 40,
        seed: int = 0,
    ) -> "CategoryEmbeddings":
        cols = as_list(cols)
        tokens = [
            concat(lit(f"{i}:"), _category_key(train, name))
            for i, name in enumerate(cols)
        ]
        tokens_df = train.select(
            array(*tokens).alias("tokens"), column(label).alias("label")
        )
        distinct_tokens = (
            tokens_df.select(explode("tokens")).distinct().limit(MAX_NETWORK_INPUTS + 1)
        )
        vocabulary = sorted(token for (token,) in distinct_tokens.collect())
        if not 0 < len(vocabulary) <= MAX_NETWORK_INPUTS:
            raise ValueError(
                f"the columns must have between 1 and {MAX_NETWORK_INPUTS} values in all"
            )

        encoder = CountVectorizerModel.from_vocabulary(vocabulary, "tokens", "features")
        network = MultilayerPerceptronClassifier(
            layers=[len(vocabulary), width, 2], maxIter=iterations, seed=seed
        ).fit(encoder.transform(tokens_df))
        input_weights = network.weights.toArray()[: len(vocabulary) * width].reshape(
            -1, width
        )
        vectors = {name: {} for name in cols}
        for token, vector in zip(vocabulary, input_weights.tolist()):
            i, category = token.split(":", 1)
            vectors[cols[int(i)]][category] = vector
        return cls(vectors, width)

    def transform(self, df: DataFrame, suffix: str = "_vector") -> DataFrame:
        """Add an embedding column for each fitted column. Unseen categories get a zero vector."""
        zeros = array_repeat(lit(0.0), self.width)
        return df.withColumns(
            {
                name
                + suffix: coalesce(
                    lookup_value(_category_key(df, name), embeddings), zeros
                )
                for name, embeddings in self.vectors.items()
            }
        )


def _category_key(df: DataFrame, name: str) -> Column:
    return coalesce(
        concat(lit("="), nan_as_null(df, name).cast("string")), lit("missing")
    )

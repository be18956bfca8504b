"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All
but the last preserve the input columns, including any extra ones. Empty input produces empty
output. See the operators' docstrings for details on edge cases.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from tripgrid.llm import queries
from tripgrid.llm.jaccard_join import drop_near_duplicates
from tripgrid.llm.language_id import LanguageIdentifier, filter_identified
from tripgrid.llm.mixing import Mix, cycling_weights
from tripgrid.llm.packing import pack_documents
from tripgrid.llm.substring_dedup import remove_repeats
from tripgrid.llm.token_counts import read_tokenizer
from tripgrid.runtime import new_scratch_path
from tripgrid.sources.inputs import get_input_path


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Train a language identifier on the ``lang`` labels and drop unidentified documents.

    Null texts and texts without letters are dropped. Duplicate rows and rows missing a label or id
    are classified by their text as usual. If no row is labeled, every text with a letter is kept.
    """
    return filter_identified(docs, LanguageIdentifier(docs))


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents, keeping only the first row of each group of exact or near duplicates.

    Null and blank texts are never grouped and are kept. Rows without an id sort last in a group.
    """
    return drop_near_duplicates(docs, shingle_words=5, threshold=0.8)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages of 13 or more words seen in an earlier document, and drop emptied documents.

    Null and blank texts are unchanged. Rows sharing an id are not deduplicated against each other.
    """
    return _update_n_chars(remove_repeats(docs, min_words=13))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source to its target weight, for at most three epochs.

    Texts are never truncated: a source's last document is included or excluded in full, whichever
    is closer to the target. Repeated documents keep their id. A null source is treated as its own
    source, and null and blank texts are never sampled.
    """
    weights = cycling_weights(docs, queries.SOURCE_WEIGHTS)
    return _update_n_chars(
        Mix(docs, weights, budget=1.0, max_epochs=3).documents(whole=True)
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all rows, including duplicates, into token sequences.

    A null or empty text contributes only the end-of-document token.
    """
    tokenizer = read_tokenizer(queries.PACKING_TOKENIZER)
    return pack_documents(
        docs, tokenizer, queries.SEQUENCE_TOKENS, queries.END_OF_DOCUMENT
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("jaccard_join", keep_one_of_each_group),
    ("substring_dedup", cut_repeated_passages),
    ("source_mixing", mix_sources),
    ("best_fit_packing", pack_sequences),
]


def run_pipeline(
    spark: SparkSession, sf_dir: str, output: str | None = None
) -> DataFrame:
    """Run the stages on ``documents``, writing each result under ``output`` and reading it back.

    ``output`` must be a new path. It defaults to a scratch path shared by the executors.
    """
    output = output or new_scratch_path(spark)
    docs = spark.read.parquet(get_input_path(sf_dir, "documents"))
    for name, stage in STAGES:
        result = stage(spark, docs, sf_dir)
        result.write.parquet(f"{output}/{name}")
        docs = spark.read.schema(result.schema).parquet(f"{output}/{name}")
    return docs


def main() -> None:
    """Run the pipeline from the command line, or with ``spark-submit``."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("inputs", help="the folder that holds documents.parquet")
    parser.add_argument(
        "output", help="a new folder, which gets a table for each stage"
    )
    args = parser.parse_args()
    spark = SparkSession.builder.appName("corpus_pipeline").getOrCreate()
    run_pipeline(spark, args.inputs, args.output)


def _update_n_chars(docs: DataFrame) -> DataFrame:
    """Recompute the ``n_chars`` column, if present, from ``text``."""
    if "n_chars" not in docs.columns:
        return docs
    return docs.withColumn("n_chars", expr("BIGINT(char_length(text))"))


if __name__ == "__main__":
    main()

"""From raw documents to token ids: quality, near-duplicates, secrets, source mix, tokens."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barforge import session
from barforge.llm import mixing, near_duplicates, pieces, quality, secrets


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the surface rules and read like those people marked as good.

    Null and empty texts are too short and go. Repeated rows are judged alike.
    """
    trusted = quality.trusted_ids(spark.read.parquet(f"{sf_dir}/labels.parquet"))
    rows = docs.select(F.struct("*").alias("_row"), "doc_id", "text")
    return quality.judge(rows, quality.log_ratios(docs, trusted)).where("kept").select("_row.*")


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The first document of every near-duplicate group.

    Rows that share its doc_id stay together. Null and empty texts resemble nothing and stay, and
    so do rows without a doc_id.
    """
    gone = near_duplicates.group(docs).where("not kept").select("doc_id").distinct()
    return docs.join(gone, "doc_id", "left_anti").select(*docs.columns)


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with the credentials masked that only their owner's texts hold. Null texts stay null."""
    return secrets.mask_live(docs, F.concat_ws("/", "source", "lang"), F.col("source"))


def _mixed(docs: DataFrame) -> DataFrame:
    """(_row, mix_order): every row of `docs` whole, in the order of the mix; equal documents give equal places."""
    rows = docs.select(F.struct("*").alias("_row"), "doc_id", "source")
    return mixing.mix_order(rows, mixing.tempered_weights(docs)).orderBy("mix_order").select("_row", "mix_order")


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents in the order of the mix. Those without a source are mixed in as one source of their own."""
    return _mixed(docs).select("_row.*")


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents with their token ids and mix_order, their place in the mix.

    A table read from several files comes in any order, so the place is found again here
    and kept as a column: sort by it to read the documents as mixed. Columns of the input named
    mix_order, tokens or exact are replaced. Null and empty texts have no tokens.
    """
    placed = _mixed(docs).select("_row.*", F.col("mix_order").alias("_place")).drop("mix_order")
    return pieces.encode(placed.withColumnRenamed("_place", "mix_order"), pieces.default_model())


STAGES = [
    ("quality", keep_good),
    ("near_duplicates", keep_one_of_each),
    ("secrets", mask_secrets),
    ("mix", mix_sources),
    ("tokens", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table.

    Each stage's result is written to the shared folder and stays there; what its operators
    wrote on the way is deleted.
    """
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        with session.temporary_tables(spark):
            docs = session.land(spark, stage(spark, docs, sf_dir), f"pipeline_{name}", keep=True)
    return docs

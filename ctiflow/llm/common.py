"""Column helpers and storage shared by the corpus operators."""

from __future__ import annotations

import os
import uuid
import zipfile
from pathlib import Path

from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ctiflow.session import checkpoint_root, new_work_dir

# The characters that separate words: space, tab, newline, vertical tab, form
# feed and carriage return.  Any other character belongs to a word.
WHITE_SPACE = " \t\n\x0b\f\r"

# The tokenizer file whose ids training sequences hold.
TRAINING_TOKENIZER = "word_bpe_49k.json"


def tokenizer_file(name: str = TRAINING_TOKENIZER) -> str:
    """The path of a tokenizer file, in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def text_or_empty(column: str | Column) -> Column:
    """The text of a row; a null counts as the empty text."""
    return F.coalesce(F.col(column) if isinstance(column, str) else column, F.lit(""))


def words_of(text: Column) -> Column:
    """The words of a text as an array, unchanged and in order."""
    trimmed = F.btrim(text, F.lit(WHITE_SPACE))
    return bind(
        trimmed,
        lambda t: F.when(t == "", F.array().cast("array<string>")).otherwise(
            F.split(t, r"[\x20\x09-\x0D]+", -1)
        ),
    )


def bind(value: Column, body) -> Column:
    """``body(value)``, with ``value`` computed once however often body uses it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def stored(df: DataFrame) -> DataFrame:
    """The rows of ``df`` written to the cluster's shared checkpoint folder.

    Later uses read them back instead of computing them again, also after the
    executors that computed them are lost.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint()


def written(df: DataFrame, name: str) -> DataFrame:
    """Like ``stored``, as Parquet: the planner then knows the size of the
    files and broadcasts them only if they are small."""
    path = new_work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


_shipped: set[str] = set()


def ship_code() -> None:
    """Give the executors this package, once for each Spark application.

    Operators with Python functions call it, so that they run on clusters and
    in folders where the package isn't installed.
    """
    context = SparkSession.active().sparkContext
    if context.applicationId in _shipped:
        return
    package = Path(__file__).parents[1]
    bundle = Path(SparkFiles.getRootDirectory(), f"{package.name}_{uuid.uuid4().hex[:8]}.zip")
    with zipfile.ZipFile(bundle, "w", zipfile.ZIP_DEFLATED) as out:
        for source in sorted(package.rglob("*.py")):
            out.write(source, source.relative_to(package.parent))
    context.addPyFile(str(bundle))
    _shipped.add(context.applicationId)

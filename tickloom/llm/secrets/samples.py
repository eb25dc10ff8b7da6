"""Synthetic training samples for the randomness model, for teams without labelled data."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    col,
    concat,
    concat_ws,
    elt,
    explode,
    initcap,
    left,
    lit,
    lower,
    overlay,
    pmod,
    regexp_extract_all,
    repeat,
    right,
    sha2,
    size,
    split,
    substr,
    transform,
    translate,
    unhex,
    upper,
    xxhash64,
)

from tickloom.llm.secrets.markov import ALPHABET
from tickloom.llm.texts import bounded_sample, sanitised_text

# Words that are common in the names of variables, files and settings.
_CODE_WORDS = """
    abstract access account adapter address application argument array async attribute backup batch
    binding block body buffer build button cache callback change channel check child class client
    column command component config connection constant container content context controller convert
    copy count create current custom data database debug default delete deploy description device
    directory dispatch display document download draw dynamic element enable encoding engine entry
    environment error event example exception execute export extension factory feature fetch field
    file filter flag format frame function generate get global graph group handler header height
    helper history image import index info input instance interface internal item java job key label
    layout length level library limit link list listener load local lock logger login manager
    mapping maximum memory message method minimum model module name network next node number object
    offset open option output package page parameter parser path payment platform plugin policy
    position private process product profile project property provider proxy public python query
    queue range read record reference register release remove render report request resource
    response result retry return row schema scope script search security select server service
    session set settings size socket source stack start state static status storage stream string
    style support switch system table target task template test text thread timeout type update user
    util validate value version view width window with worker wrapper write zone
"""
_WORDS_PER_NAME = 3


def build_labelled_samples(
    documents: DataFrame,
    max_documents: int = 200,
    generated: int = 20_000,
    seed: int = 0,
) -> DataFrame:
    """Build `text` and `is_random` rows for `generated` random keys and as many code identifiers.

    Additional identifiers are built from the words of at most `max_documents` sampled documents, so
    that long words in the corpus's languages are not classified as random.
    """
    spark = documents.sparkSession
    phrase_pattern = rf"(?:\b[A-Za-z]+\b[^A-Za-z0-9]*){{1,{_WORDS_PER_NAME}}}"
    phrases_df = bounded_sample(documents.select("text"), max_documents).select(
        explode(regexp_extract_all(sanitised_text(), lit(phrase_pattern), 0)).alias(
            "phrase"
        )
    )
    corpus_words = regexp_extract_all(lower("phrase"), lit("[a-z]+"), 0)
    corpus_identifiers_df = _format_identifiers(
        phrases_df.select(corpus_words.alias("words"))
    )
    non_random_df = generate_identifiers(spark, generated, seed).union(
        corpus_identifiers_df
    )
    random_df = generate_random_keys(spark, generated, seed).withColumn(
        "is_random", lit(True)
    )
    return random_df.union(non_random_df.withColumn("is_random", lit(False)))


def generate_random_keys(spark: SparkSession, count: int, seed: int) -> DataFrame:
    """Generate hash-derived keys of 20 to 40 characters in common key encodings, as `text`."""
    hex_digest = sha2(concat_ws(":", lit(seed), "id"), 384)
    base64 = F.base64(unhex(hex_digest))
    alnum = translate(base64, "+/", "")
    encodings = [hex_digest, upper(hex_digest), base64, translate(base64, "+/", "-_")]
    key = _pick_by_index([*encodings, alnum, upper(alnum), lower(alnum)], col("id"))
    return spark.range(count).select(
        left(key, 20 + pmod(F.hash("id"), 21)).alias("text")
    )


def generate_identifiers(spark: SparkSession, count: int, seed: int) -> DataFrame:
    """Generate identifiers from common programming words, plus single-character runs, as `text`."""
    vocabulary = split(lit(_CODE_WORDS.strip()), r"\s+")
    words = [
        vocabulary[pmod(F.hash("id", lit(seed), lit(position)), size(vocabulary))]
        for position in range(_WORDS_PER_NAME)
    ]
    char_run = repeat(substr(lit(ALPHABET), col("id").cast("int") + 1, lit(1)), 40)
    char_indices_df = spark.range(count // 20).select(
        (col("id") % len(ALPHABET)).alias("id")
    )
    identifiers_df = _format_identifiers(
        spark.range(count).select(array(words).alias("words"))
    )
    return identifiers_df.union(char_indices_df.select(char_run))


def _format_identifiers(words_df: DataFrame) -> DataFrame:
    pascal_case = array_join(transform("words", lambda word: initcap(word)), "")
    camel_case = overlay(pascal_case, lower(left(pascal_case, lit(1))), 1)
    joined = [array_join("words", sep) for sep in ("", "_", "-", "/")]
    identifier = _pick_by_index(
        [pascal_case, camel_case, *joined, *map(upper, joined[:2])], F.hash("words")
    )
    number = pmod(xxhash64("words"), 10**8).cast("string")
    suffixes = [right(number, lit(1)), *(concat(lit(sep), number) for sep in "_-")]
    suffix = _pick_by_index(
        [*suffixes, *[lit("")] * 17], F.hash("words", lit("ending"))
    )
    return words_df.select(concat(identifier, suffix).alias("text"))


def _pick_by_index(choices: list[Column], index: Column) -> Column:
    return elt((pmod(index, len(choices)) + 1).cast("int"), *choices)

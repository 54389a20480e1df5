"""Validate messages against a blocklist table instead of the built-in forbidden words."""

from itertools import islice

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql.functions import array, array_min, arrow_udf, coalesce, col, lit, when

from millrace.functions.strings import clean, exceeds_utf16_length
from millrace.operators import messages
from millrace.operators.messages import DEFAULT_RULES, ValidationRules
from millrace.sources.tables import load

# Terms over the message length limit are dropped, so this bounds the size of each broadcast.
TERMS_PER_AUTOMATON = 50_000
_MATCH_SCHEMA = "struct<term_rank: bigint, matched_term: string>"


def validate_against_blocklist(
    records: DataFrame,
    blocked_terms: DataFrame,
    max_length: int = DEFAULT_RULES.max_length,
) -> DataFrame:
    """Return each message's rejection ``reason`` and, if forbidden, its lowest-ranked matching term.

    Terms are normalized like messages and matched as literal substrings. The blocklist is split into
    Aho-Corasick automata of bounded size, each of which scans every message once, so no shuffle is
    needed. All automata must fit in a task's memory together.
    """
    term = col("matched_term")
    normalized_terms = blocked_terms.select(
        "term_rank", clean(col("term")).alias("matched_term")
    )
    terms = normalized_terms.filter(
        (term != "") & ~exceeds_utf16_length(term, max_length)
    ).toLocalIterator()
    text = when(col("reason").isNull(), col("clean_text")).otherwise("")
    matches = [lit(None).cast(_MATCH_SCHEMA)]
    while chunk := list(islice(terms, TERMS_PER_AUTOMATON)):
        matches.append(_match_lowest_ranked_term(records.sparkSession, text, chunk))
    validated = messages.validate(
        records, ValidationRules(max_length, forbidden_words=())
    )
    matched = validated.withColumn("match", array_min(array(*matches)))
    reason = coalesce("reason", when(col("match").isNotNull(), "forbidden"))
    return matched.select(
        "seq", reason.alias("reason"), "match.term_rank", "match.matched_term"
    )


def _match_lowest_ranked_term(
    spark: SparkSession, text: Column, terms: list[Row]
) -> Column:
    automaton = ahocorasick.Automaton()
    for rank, term in sorted(terms, reverse=True):
        automaton.add_word(term, (rank, term))
    broadcast_automaton = spark.sparkContext.broadcast(automaton)

    @arrow_udf(_MATCH_SCHEMA)
    def find_best_match(texts: pa.Array) -> pa.Array:
        matcher = broadcast_automaton.value
        matcher.make_automaton()
        best_matches = [
            min((match for _, match in matcher.iter(message)), default=None)
            for message in texts.to_pylist()
        ]
        return pa.array(
            best_matches,
            pa.struct([("term_rank", pa.int64()), ("matched_term", pa.string())]),
        )

    return find_best_match(text)


def validate_with_term_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each message against the ``blocked_terms`` table and return the result with any matched term."""
    return validate_against_blocklist(
        load(spark, data_dir, "text_input"), load(spark, data_dir, "blocked_terms")
    )

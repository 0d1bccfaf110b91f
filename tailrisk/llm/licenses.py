"""Licence detection with ordered signature rules.

Texts become plain words, each after one space.  One pass finds the keywords of a
text, and only their rules are tried.  Every match is an interval of words; a match
that lies inside another one of the same or a better priority is suppressed, so that
"gnu general public license version 3" is not also reported as the unversioned family.
All of it is built-in column functions.
"""

from __future__ import annotations

import re
from importlib.resources import files
from itertools import groupby
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tailrisk.llm.tables import read_corpus_table, whole_text

# Everything in ASCII that is neither a digit nor a lower-case letter parts words.
NOT_WORD = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
# Phrases that always count, with their labels.
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}
PRIORITIES = 3
# How sure a match of each priority is that the text states a licence.
SURENESS = (0.95, 0.8, 0.4)
SPAN = "struct<start:int,end:int,priority:int,label:string>"
# Marks around a match; neither can occur in a word.
_OPEN, _CLOSE = "\x01", "\x02"


def signature_rules() -> list[tuple[int, str, str, str]]:
    """(priority, label, keyword, expression) of every rule, in order."""
    lines = (files(__package__) / "license_rules.txt").read_text("utf-8").splitlines()
    rules = [[part.strip() for part in line.split("|", 3)] for line in lines if line.strip() and line[0] != "#"]
    return [(int(priority), label, keyword, expression) for priority, label, keyword, expression in rules]


def spaced_words(text: Column) -> Column:
    """The text's words, lower-cased, with one space between them."""
    return F.trim(F.regexp_replace(F.translate(text, ascii_uppercase, ascii_lowercase), NOT_WORD, " "))


def _places(words: Column, expression: Column, mark: str) -> Column:
    """Numbers of the words that carry a mark once all matches are marked."""
    found = F.concat(F.lit(" ("), expression, F.lit(")(?= )"))
    marked = F.split(F.regexp_replace(words, found, F.lit(f" {_OPEN}$1{_CLOSE}")), " ")
    return F.filter(F.transform(marked, lambda w, i: F.when(F.contains(w, F.lit(mark)), i - 1)), lambda i: i.isNotNull())


def found_stems(words: Column, stems: list[str]) -> Column:
    """The stems that start at a word of the text.  They are grouped by first letter,
    so that most words are passed over after one comparison per letter."""
    letters = [
        f"{first}(?:{'|'.join(stem[1:] for stem in of_letter)})"
        for first, of_letter in groupby(sorted(stems), lambda stem: stem[0])
    ]
    return F.array_distinct(F.regexp_extract_all(words, F.lit(f" (?=({'|'.join(letters)}))"), 1))


def matches(words: Column, stems: Column, rules: Column) -> Column:
    """Intervals of words (start, end inclusive) that the rules match, rule by rule.
    ``words`` must begin and end with a space, ``stems`` are those found in it."""

    def of_rule(rule: Column) -> Column:
        places = F.arrays_zip(
            _places(words, rule["expression"], _OPEN).alias("start"), _places(words, rule["expression"], _CLOSE).alias("end")
        )
        return F.transform(
            places,
            lambda p: F.struct(p["start"].alias("start"), p["end"].alias("end"), rule["priority"].alias("priority"), rule["label"].alias("label")),
        )

    tried = F.filter(
        rules,
        lambda r: F.array_contains(stems, r["stem"]) & F.rlike(words, F.concat(F.lit(" (?:"), r["expression"], F.lit(") "))),
    )
    return F.flatten(F.transform(tried, of_rule))


def unsuppressed(found: Column) -> Column:
    """The intervals that lie in no other of the same or a better priority.

    In order of start, longest first, an interval lies in an earlier one if one
    has reached its end; the furthest end so far is kept for each priority."""
    ordered = F.array_sort(
        F.transform(found, lambda m: F.struct(m["start"].alias("start"), (-m["end"]).alias("minus_end"), m["priority"].alias("priority"), m["label"].alias("label")))
    )
    start = F.struct(
        F.array_repeat(F.lit(-1), PRIORITIES).alias("reach"), F.array().cast(f"array<{SPAN}>").alias("kept")
    )

    def add(state: Column, m: Column) -> Column:
        end = -m["minus_end"]
        span = F.struct(m["start"].alias("start"), end.alias("end"), m["priority"].alias("priority"), m["label"].alias("label"))
        inside = F.element_at(state["reach"], m["priority"]) >= end
        reach = F.transform(state["reach"], lambda r, i: F.when(i + 1 >= m["priority"], F.greatest(r, end)).otherwise(r))
        return F.struct(
            reach.alias("reach"), F.when(inside, state["kept"]).otherwise(F.concat(state["kept"], F.array(span))).alias("kept")
        )

    return F.aggregate(ordered, start, add, lambda state: state["kept"])


def _rule_table(rules: list[tuple[int, str, str, str]], stems: list[str]) -> Column:
    stem_of = lambda keyword: next(stem for stem in stems if keyword.startswith(stem))
    return F.array(*[
        F.struct(F.lit(p).alias("priority"), F.lit(label).alias("label"), F.lit(stem_of(k)).alias("stem"), F.lit(e).alias("expression"))
        for p, label, k, e in rules
    ])


def scan_licenses(documents: DataFrame) -> DataFrame:
    """(doc_id, n_words, phrases, detections), one row per input row.

    ``phrases`` are all places of the phrases that always count, ``detections``
    what the signature rules found and did not suppress; both are arrays of
    (start, end, priority, label) in words from 0.  Null, empty and blank texts
    have no words and no matches.  Other columns are not read.
    """
    rules = signature_rules()
    phrases = [(1, label, phrase, re.escape(phrase).replace("\\ ", " ")) for phrase, label in PHRASES.items()]
    # A keyword that starts with another one need not be looked for on its own.
    keywords = {keyword for _, _, keyword, _ in rules + phrases}
    stems = [k for k in keywords if not any(k.startswith(other) for other in keywords - {k})]
    rows = documents.select("doc_id", spaced_words(whole_text()).alias("_plain"))
    rows = rows.select(
        "doc_id",
        F.when(F.col("_plain") == "", 0).otherwise(F.length("_plain") - F.length(F.replace("_plain", F.lit(" "))) + 1).cast("long").alias("n_words"),
        F.concat(F.lit(" "), "_plain", F.lit(" ")).alias("_words"),
    )
    rows = rows.withColumn("_stems", found_stems(F.col("_words"), stems))
    words, found, none = F.col("_words"), F.col("_stems"), F.array().cast(f"array<{SPAN}>")
    some = F.size(found) > 0
    return rows.select(
        "doc_id", "n_words",
        F.when(some, matches(words, found, _rule_table(phrases, stems))).otherwise(none).alias("phrases"),
        F.when(some, unsuppressed(matches(words, found, _rule_table(rules, stems)))).otherwise(none).alias("detections"),
    )


def document_licenses_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licences that each stored document names, with the places of the main phrases."""
    found = scan_licenses(read_corpus_table(spark, data_dir, "documents"))
    labels = lambda column: F.transform(column, lambda m: m["label"])
    starts = F.transform("phrases", lambda m: m["start"].cast("long"))
    joined = lambda names: F.array_join(F.array_sort(F.array_distinct(names)), ",")
    sureness = F.transform(
        F.concat("phrases", "detections"), lambda m: F.element_at(F.array(*map(F.lit, SURENESS)), m["priority"])
    )
    return found.select(
        "doc_id", "n_words", F.size("phrases").cast("long").alias("n_base"),
        F.array_min(starts).alias("first_word"), F.array_max(starts).alias("last_word"),
        joined(labels("phrases")).alias("base_labels"),
        joined(F.concat(labels("phrases"), labels("detections"))).alias("labels"),
        F.coalesce(F.array_max(sureness), F.lit(0.0)).cast("double").alias("score"),
    )

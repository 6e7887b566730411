"""Skills that a posting's description mentions but its skill list lacks."""

from __future__ import annotations

from collections.abc import Iterator

import ahocorasick
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Names looked for in one pass over the descriptions.
NAMES = 200_000


def compared_form(text: Column) -> Column:
    """Lower case, runs of white space as one space, no outer spaces."""
    return F.trim(F.regexp_replace(F.lower(text), r"[ \t\n\r]+", " "))


def names_in(text: str, names: ahocorasick.Automaton) -> set[str]:
    """The names that stand in a text without a letter or digit directly before or after them."""
    def joins(at: int) -> bool:
        return 0 <= at < len(text) and (text[at].isalpha() or text[at].isdecimal())

    return {name for end, name in names.iter(text) if not joins(end + 1) and not joins(end - len(name))}


def _finder(names: list[str]):
    """A function that finds all names in one walk through each text, however many there are."""
    @F.pandas_udf("array<string>")
    def run(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        automaton = ahocorasick.Automaton()
        for name in names:
            automaton.add_word(name, name)
        automaton.make_automaton()
        for texts in batches:
            yield texts.map(lambda t: sorted(names_in(t, automaton)) if t else [])

    return run


def skills_from_descriptions(raw: DataFrame, postings: DataFrame, skills: DataFrame) -> DataFrame:
    """(source_job_id, skill_name) of mentioned skills, names in their compared form.

    Descriptions are searched where they are read; only what was found is joined to the valid
    ``postings``. ``skills`` holds a column ``skill_name`` and is searched for in blocks of ``NAMES``.
    """
    named = skills.select(compared_form(F.col("skill_name")).alias("n")).filter("n != ''").distinct()
    names = [r.n for r in named.toLocalIterator()]
    text = compared_form(F.col("description"))
    found = None
    for first in range(0, max(1, len(names)), NAMES):
        part = raw.select("source_job_id", F.explode(_finder(names[first:first + NAMES])(text)).alias("skill_name"))
        found = part if found is None else found.unionByName(part)
    known = postings.select("source_job_id", F.transform("skills", compared_form).alias("_known"))
    return (found.distinct().join(known, "source_job_id").filter(~F.array_contains("_known", F.col("skill_name")))
            .select("source_job_id", "skill_name"))

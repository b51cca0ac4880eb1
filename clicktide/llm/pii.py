"""Replace personal data (PII) with realistic surrogate values, without Python UDFs.

All mentions of an entity get the same surrogate across the corpus, and no two entities share one.
Surrogates are derived from a secret, so they are deterministic across runs, and a guessed value
cannot be checked against its surrogate without the secret. Only documents with mentions are
shuffled.
"""

from __future__ import annotations

import hashlib
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    col,
    collect_list,
    concat,
    concat_ws,
    format_string,
    left,
    lit,
    monotonically_increasing_id,
    posexplode,
    regexp_extract_all,
    sha2,
    sort_array,
    split,
    struct,
    zip_with,
)

from clicktide.llm.entities import GIVEN_NAMES, EntityDetector, NameLists
from clicktide.llm.spread import salted_left_join, store
from clicktide.llm.surrogates import (
    canonicalize,
    generate_surrogate,
    stem,
    match_mention_format,
)

_ENTITY_KEY = ["kind", "value"]


def replace_personal_data(
    docs: DataFrame,
    secret: str,
    max_attempts: int = 8,
    given_names: NameLists = GIVEN_NAMES,
) -> DataFrame:
    """Replace names, email and IP addresses, numbers and credentials in `text` with surrogates.

    Adds a `replaced` column listing each mention's `kind` and `surrogate` in order. Texts without
    mentions, including nulls, are unchanged. Every row is preserved regardless of its id. Other
    columns are preserved; an existing `replaced` column is overwritten.

    `given_names` holds lists of names, each for a single script and gender, with at most 5,000 names
    in total. They are used to detect where a name starts, and each is replaced by another name from
    the same list.

    Query plans expose a digest of the secret, and the intermediate tables written to the shared
    directory for the duration of the run contain real values. Both need the same protection as the
    input.
    """
    docs = docs.drop("replaced")
    detector = EntityDetector(given_names)
    has_mentions = detector.has_mentions(col("text"))
    row_columns = [
        struct("*").alias("row"),
        monotonically_increasing_id().alias("row_id"),
    ]
    pii_docs = store(docs.filter(has_mentions).select(*row_columns))

    text = col("row.text")
    matches = posexplode(regexp_extract_all(text, detector.pattern_for(text), 0))
    mentions = pii_docs.select("row_id", matches.alias("place", "mention"))
    mentions = mentions.withColumn("kind", detector.kind_of(col("mention")))
    mentions = store(
        mentions.withColumn("value", canonicalize(col("kind"), col("mention")))
    )
    entities = mentions.select(_ENTITY_KEY).distinct()
    surrogates = assign_surrogates(entities, secret, max_attempts, given_names)

    formatted = match_mention_format(
        col("kind"), col("mention"), col("surrogate")
    ).alias("surrogate")
    replacements = (
        salted_left_join(mentions, surrogates, _ENTITY_KEY, "row_id")
        .select(
            "row_id",
            struct("place", struct("kind", formatted).alias("new")).alias("change"),
        )
        .groupBy("row_id")
        .agg(sort_array(collect_list("change"))["new"].alias("replaced"))
    )
    segments = split(text, detector.pattern_for(text))
    parts = zip_with(
        segments,
        "replaced",
        lambda segment, repl: concat_ws("", segment, repl.surrogate),
    )
    pseudonymized = (
        pii_docs.join(replacements, "row_id")
        .withColumn("row", col("row").withField("text", array_join(parts, "")))
        .select("row.*", "replaced")
    )
    empty_array = array().cast(pseudonymized.schema["replaced"].dataType)
    return (
        docs.filter(~has_mentions)
        .withColumn("replaced", empty_array)
        .union(pseudonymized)
    )


def assign_surrogates(
    entities: DataFrame,
    secret: str,
    max_attempts: int = 8,
    given_names: NameLists = GIVEN_NAMES,
) -> DataFrame:
    """Add a `surrogate` column to a DataFrame of distinct (`kind`, `value`) rows.

    A candidate is rejected if it collides with a real value or another entity's surrogate. When
    several entities generate the same candidate, the smallest value gets it and the others retry.
    An entity with no free surrogate in its format after `max_attempts` attempts falls back to a
    keyed tag such as ``[ipv4-5f0c...]``. Given names are only permuted. The masculine and feminine
    forms of a surname share a seed, so family members keep matching surnames.
    """
    key = hashlib.sha256(secret.encode()).hexdigest()
    pending = entities = store(entities)
    reserved = entities.filter("kind != 'given_name'").toDF("kind", "surrogate")
    kind = col("kind")
    value = col("value")
    assignments = []
    for attempt in range(max_attempts):
        seeded = pending.withColumn(
            "seed", _derive_seed(key, attempt, stem(kind, value))
        )
        surrogate = generate_surrogate(
            kind, value, col("seed"), key, given_names
        ).alias("surrogate")
        candidates = seeded.groupBy("kind", surrogate).agg(
            F.min("value").alias("value")
        )
        accepted = store(candidates.join(reserved, ["kind", "surrogate"], "left_anti"))
        assignments.append(accepted)
        if accepted.count() == pending.count():
            break
        reserved = reserved.union(accepted.select("kind", "surrogate"))
        pending = store(pending.join(accepted, _ENTITY_KEY, "left_anti"))
    else:
        tag = format_string(
            "[%s-%s]", "kind", left(_derive_seed(key, max_attempts, value), lit(32))
        )
        assignments.append(pending.withColumn("surrogate", tag))
    return reduce(DataFrame.unionByName, assignments).select(*_ENTITY_KEY, "surrogate")


def _derive_seed(key: str, attempt: int, value: Column) -> Column:
    inner_hash = sha2(concat_ws(" ", lit(key), lit(str(attempt)), "kind", value), 256)
    return sha2(concat(lit(key), inner_hash), 256)

"""Replacing personal data by keyed surrogates, with built-in functions only.

Names, e-mail addresses, phone, card, account and national id numbers, IP addresses and secrets are detected
(`pii_entities`). Each distinct entity of the corpus gets one surrogate (`pii_surrogates`), so all its mentions still
refer to the same thing. Collision checks see to it that no two entities share a surrogate, and that no surrogate is
itself an entity of the corpus.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_join,
    array_max,
    array_sort,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    explode,
    flatten,
    get,
    initcap,
    lit,
    map_from_arrays,
    map_keys,
    min_by,
    posexplode,
    regexp_extract_all,
    reverse,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    try_element_at,
    upper,
    when,
    zeroifnull,
    zip_with,
)

from cardrisk.llm.corpus import (
    ROW_KEY,
    bind_once,
    materialize_keyed_texts,
    row_key_columns,
    salted_join,
)
from cardrisk.llm.pii_entities import (
    MENTION_PATTERN,
    NAME_KINDS,
    WORD_END,
    WORD_START,
    parse_mention,
    format_like_original,
)
from cardrisk.llm.pii_names import MAX_NAME_PARTS, VERB_USAGE_PATTERN
from cardrisk.llm.pii_surrogates import hmac_seed, surrogate
from cardrisk.session import get_shuffle_partition_count
from cardrisk.sources.scratch import materialize

_ENTITY_KEY = ["kind", "identity"]
_ATTEMPTS_PER_ROUND = 4
_MAX_ATTEMPTS = 120


def pseudonymize_pii(documents: DataFrame, key: bytes) -> DataFrame:
    """For each row: `doc_id`, its `text` with surrogates, `n_replaced` mentions and the `kinds` that were found.

    The same key and corpus give the same result. A given name or surname that a document has in a full or titled name
    is also replaced where it stands alone there, in capitals too, unless it is used as a verb. If it is both, it is
    taken for what it was first. The key is part of the query plan, so keep event logs private.

    Texts without personal data, also null and empty ones, come back unchanged. A very long text is searched and
    rewritten whole, in memory proportional to its length. Repeated rows get the same result, an id may be null, an
    empty table gives no rows, and other columns are ignored.
    """
    if not key:
        raise ValueError("the key must not be empty")
    parts = _explode_mention_parts(materialize_keyed_texts(documents))
    surrogates = assign_surrogates(
        parts.groupBy(*_ENTITY_KEY).agg(F.min("gender").alias("gender")), key
    )
    replaced = salted_join(
        parts, surrogates, _ENTITY_KEY, [*ROW_KEY, "mention"], "inner"
    )
    replaced = replaced.withColumn(
        "new", format_like_original(col("kind"), col("value"), col("surrogate"))
    )
    in_order = sort_array(
        collect_set(struct("mention", "part", "kind", "lead", "value", "new"))
    )
    edits = replaced.groupBy(*ROW_KEY).agg(in_order.alias("edits"))

    texts = documents.select(*row_key_columns(), col("doc_id").cast("bigint"), "text")
    return texts.join(edits, ROW_KEY, "left").select(
        "doc_id",
        when(col("edits").isNull(), col("text"))
        .otherwise(_apply_mention_edits())
        .alias("text"),
        zeroifnull(array_max("edits.mention") + 1).cast("bigint").alias("n_replaced"),
        coalesce(array_sort(array_distinct("edits.kind")), array()).alias("kinds"),
    )


def assign_surrogates(entities: DataFrame, key: bytes) -> DataFrame:
    """Give each distinct `kind` and `identity`, which may have a `gender`, a `surrogate` of its own.

    Every entity makes a few proposals at once. One that is an original, or is already given away, fails. Of equal
    proposals the earliest attempt wins, and then the smallest identity. Entities that win nothing try again.
    """
    waiting = entities = materialize(entities)
    taken = entities.select("kind", col("identity").alias("surrogate"))
    assigned = []
    for first in range(0, _MAX_ATTEMPTS, _ATTEMPTS_PER_ROUND):
        kind = col("kind")
        identity = col("identity")
        attempt = col("attempt")
        proposals = (
            waiting.repartition(
                get_shuffle_partition_count(entities.sparkSession), *_ENTITY_KEY
            )
            .withColumn(
                "attempt",
                explode(sequence(lit(first), lit(first + _ATTEMPTS_PER_ROUND - 1))),
            )
            .withColumn("seed", hmac_seed(key, kind, identity, attempt.cast("string")))
            .withColumn(
                "surrogate",
                surrogate(kind, identity, col("gender"), attempt, col("seed")),
            )
        )
        bids = proposals.groupBy("kind", "surrogate").agg(
            F.min(struct("attempt", "identity")).alias("bid")
        )
        won = bids.join(taken, ["kind", "surrogate"], "left_anti").select(
            "kind", "surrogate", "bid.*"
        )
        assigned.append(
            materialize(
                won.groupBy(*_ENTITY_KEY).agg(
                    min_by("surrogate", "attempt").alias("surrogate")
                )
            )
        )
        if assigned[-1].count() == waiting.count():
            return reduce(DataFrame.union, assigned)
        taken = taken.union(assigned[-1].select("kind", "surrogate"))
        waiting = materialize(waiting.join(assigned[-1], _ENTITY_KEY, "left_anti"))
    raise RuntimeError(
        f"{waiting.count()} entities found no free surrogate in {_MAX_ATTEMPTS} attempts"
    )


def _explode_mention_parts(texts: DataFrame) -> DataFrame:
    """A row for each `part` of each `mention`, both numbered from 0."""
    found = regexp_extract_all("text", lit(MENTION_PATTERN), 0)
    mentions = texts.select(*ROW_KEY, posexplode(found).alias("mention", "written"))
    parts = mentions.select(
        *ROW_KEY,
        "mention",
        posexplode(parse_mention(col("written"))).alias("part", "fields"),
    )
    return materialize(parts.select(*ROW_KEY, "mention", "part", "fields.*"))


def _apply_mention_edits() -> Column:
    """The stretches of `text` between its mentions, woven together with the mentions as `edits` rewrites them."""
    edits = col("edits")

    def rewritten(edit: Column, place: Column) -> Column:
        following = array(*[get(edits, place + step) for step in range(MAX_NAME_PARTS)])
        parts = F.filter(following, lambda part: part["mention"] == edit["mention"])
        written = transform(parts, lambda part: concat(part["lead"], part["new"]))
        return when(edit["part"] == 0, array_join(written, ""))

    def with_names(names: Column) -> Column:
        gaps = transform(
            split("text", MENTION_PATTERN, -1), lambda gap: _replace_names(gap, names)
        )
        return _interleave(gaps, array_compact(transform(edits, rewritten)))

    return bind_once(
        _build_name_map(F.filter(edits, lambda edit: edit["kind"].isin(*NAME_KINDS))),
        with_names,
    )


def _build_name_map(name_edits: Column) -> Column:
    """From each name, as written, capitalised and in capitals, to its surrogate. The first edit of a word counts."""

    def spellings(edit: Column, place: Column) -> Column:
        old, new = edit["value"], edit["new"]
        pairs = [(old, new), (initcap(old), initcap(new)), (upper(old), upper(new))]
        return array(
            *[
                struct(old.alias("old"), place.alias("place"), new.alias("new"))
                for old, new in pairs
            ]
        )

    def firsts(by_word: Column) -> Column:
        leading = F.filter(
            by_word,
            lambda entry, at: ~entry["old"].eqNullSafe(get(by_word, at - 1)["old"]),
        )
        return map_from_arrays(leading["old"], leading["new"])

    return bind_once(sort_array(flatten(transform(name_edits, spellings))), firsts)


def _replace_names(text: Column, names: Column) -> Column:
    """The text with each whole word that is a key of the ordered map replaced, and a double name before its first half.

    Names hold no special character of patterns.
    """
    any_name = array_join(reverse(map_keys(names)), "|")
    pattern = concat(
        lit(f"{WORD_START}(?!{VERB_USAGE_PATTERN})(?:"), any_name, lit(f"){WORD_END}")
    )
    new_names = transform(
        regexp_extract_all(text, pattern, 0), lambda name: try_element_at(names, name)
    )
    return when(size(names) == 0, text).otherwise(
        _interleave(split(text, pattern, -1), new_names)
    )


def _interleave(gaps: Column, fillings: Column) -> Column:
    return array_join(
        zip_with(gaps, fillings, lambda gap, filling: concat_ws("", gap, filling)), ""
    )

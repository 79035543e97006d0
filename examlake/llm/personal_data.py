"""Finds personal data, and the terms that give it away.

Patterns find e-mail addresses, IP addresses, payment cards and phone numbers.
Deleting them may not be enough: a nickname or a room number that occurs in the
same documents as an address still tells whose it was. Counts over the
corpus show which terms do. For an entity e and a term t,

    disclosure = log2(n(e,t) N / (n(e) n(t))) / log2(N / n(e))

compares what t tells about e (their pointwise mutual information) with all there is
to learn about e; N counts documents and n those that hold e, t or both. It is 1
for a term that never occurs without the entity. Terms above ``GENERALISE`` are
replaced by what kind of word they are, terms above ``REMOVE`` are taken out.
A pair needs ``CONTEXTS`` different surroundings, so copies of one text prove nothing.
They are the words within ``REACH`` characters of the entity, wherever in the document
the term stands. A disclosing term is marked at every place in the documents that hold
its entity.

Null and empty texts hold nothing. Rows that repeat id and text get the same spans. An
empty table gives an empty result.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator

import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from examlake.llm.files import stored
from examlake.llm.rows import keyed_texts
from examlake.session import work_dir
from examlake.sources.tables import read_table

KINDS = ("email", "ip", "card", "phone", "term")
REACH = 100
CONTEXTS = 3
GENERALISE, REMOVE = 0.7, 0.9
COUNTED = 500_000  # terms a task counts before it passes the counts on
PAIRED = 100_000  # the same for pairs of entity and term

LOCAL_PART = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
# Possessive forms and the look-behind keep long runs of digits linear.
IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])++")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
WORD = re.compile(r"[^\W_]+")

SPAN = "array<struct<kind: string, first: int, last: int>>"
HELD = "array<struct<entity: long, context: long>>"
TERMS = "array<struct<first: int, last: int, disclosure: double>>"


def emails(text: str) -> Iterator[tuple[int, int]]:
    """Leftmost addresses, one look at each @."""
    after = 0
    at = text.find("@")
    while at >= 0:
        before = text[after:at]
        local = len(before) - len(before.rstrip(LOCAL_PART))
        domain = DOMAIN.match(text, at + 1) if local else None
        after = domain.end() if domain else at + 1
        if domain:
            yield at - local, after
        at = text.find("@", after)


def is_card(digits: str) -> bool:
    """16 to 19 digits whose Luhn sum ends in 0."""
    if not 16 <= len(digits) <= 19:
        return False
    doubled = (int(d) * 2 for d in digits[-2::-2])
    return (sum(int(d) for d in digits[::-2]) + sum(d - 9 if d > 9 else d for d in doubled)) % 10 == 0


def _digits(text: str) -> str:
    return re.sub("[^0-9]", "", text)


def find_entities(text: str) -> list[tuple[str, int, int]]:
    """``kind``, first character and the one after the last, by kind and place."""
    found = [("email", *span) for span in emails(text)]
    for match in IP.finditer(text):
        if all(len(part.lstrip("0")) <= 3 and int(part[-4:]) <= 255 for part in match[0].split(".")):
            found.append(("ip", *match.span()))
    found += [("card", *m.span()) for m in CARD.finditer(text) if m.end() - m.start() >= 16 and is_card(_digits(m[0]))]
    found += [("phone", *m.span()) for m in PHONE.finditer(text) if 8 <= len(_digits(m[0])) <= 15]
    return found


def free_words(text: str, entities: list[tuple[str, int, int]]) -> list[tuple[str, int, int]]:
    """Words outside all entities, with their places."""
    taken = bytearray(len(text))
    for _, first, last in entities:
        taken[first:last] = b"\1" * (last - first)
    return [(word[0].lower(), *word.span()) for word in WORD.finditer(text) if taken.find(1, *word.span()) < 0]


def surroundings(text: str, entities: list[tuple[str, int, int]], words: list[tuple[str, int, int]]) -> list[tuple[int, int, set[str]]]:
    """Entity, hash of the words within reach, and these words, for every place of an entity."""
    found, starts = [], [first for _, first, _ in words]
    for kind, start, end in entities:
        own = text[start:end]
        entity = xxhash.xxh3_64_intdigest(f"{kind}:{own.lower() if kind == 'email' else own if kind == 'ip' else _digits(own)}") - (1 << 63)
        reached = words[bisect_left(starts, start - REACH) : bisect_left(starts, end + REACH)]
        near = [word for word, _, last in reached if last <= end + REACH]
        found.append((entity, xxhash.xxh3_64_intdigest(" ".join(near)) - (1 << 63), set(near)))
    return found


def scan(docs: DataFrame) -> DataFrame:
    """Per row: ``doc_id``, ``text_key``, its ``entities``, what it ``held`` of them and
    their surroundings, and its ``text`` if it has any."""

    @F.pandas_udf(f"entities {SPAN}, held {HELD}")
    def look(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for text in texts:
            entities = find_entities(text)
            around = surroundings(text, entities, free_words(text, entities)) if entities else []
            rows.append((
                [{"kind": kind, "first": a, "last": b} for kind, a, b in entities],
                [{"entity": entity, "context": context} for entity, context in sorted({x[:2] for x in around})],
            ))
        return pd.DataFrame(rows, columns=["entities", "held"])

    found = keyed_texts(docs).withColumn("found", look("text"))
    return found.select("doc_id", "text_key", "found.*", F.when(F.size("found.entities") > 0, F.col("text")).alias("text"))


def document_counts(docs: DataFrame) -> DataFrame:
    """``term`` and ``n_term``, the number of documents that hold it."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held: Counter[str] = Counter()
        for batch in batches:
            for text in batch["text"]:
                held.update(set(WORD.findall(text.lower())))
                if len(held) > COUNTED:
                    yield pd.DataFrame(held.items(), columns=["term", "n"])
                    held.clear()
        yield pd.DataFrame(held.items(), columns=["term", "n"])

    return keyed_texts(docs).select("text").mapInPandas(count, "term string, n long").groupBy("term").agg(F.sum("n").alias("n_term"))


def pair_counts(texts: DataFrame) -> DataFrame:
    """``entity``, ``term``, ``n_both`` (documents that hold both) and ``contexts`` of every pair.

    ``texts``: ``text``, ``entities`` and ``recurring``, the entities to count.
    """

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        met: Counter[tuple[int, str, int]] = Counter()
        table = lambda: pd.DataFrame([(*key, n) for key, n in met.items()], columns=["entity", "term", "context", "n"])
        for batch in batches:
            for text, spans, recurring in zip(batch["text"], batch["entities"], batch["recurring"]):
                entities = [(x["kind"], x["first"], x["last"]) for x in spans]
                words = free_words(text, entities)
                around, terms = surroundings(text, entities, words), {word for word, _, _ in words}
                for entity in recurring:
                    places = {context: near for own, context, near in around if own == entity}
                    for term in terms:
                        # A term out of reach counts with one of the entity's places.
                        contexts = [context for context, near in places.items() if term in near] or [min(places)]
                        for i, context in enumerate(contexts):
                            met[entity, term, context] += i == 0
                    if len(met) > PAIRED:  # a long list of addresses has many pairs of its own
                        yield table()
                        met.clear()
        yield table()

    # Surroundings first: they spread the pairs of a frequent entity over all tasks.
    apart = texts.mapInPandas(count, "entity long, term string, context long, n long").groupBy("entity", "term", "context").agg(F.sum("n").alias("n"))
    return apart.groupBy("entity", "term").agg(F.sum("n").alias("n_both"), F.count("*").alias("contexts"))


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Per row of ``docs``: ``doc_id``, ``text_key``, the ``entities`` that the patterns
    find, and the ``terms`` that disclose one, with their ``disclosure``."""
    folder = work_dir(docs.sparkSession, "personal-data")
    scanned = stored(scan(docs), f"{folder}/scanned")
    total = scanned.agg(F.count("*").cast("double").alias("n"))
    contexts = scanned.select(F.explode("held").alias("held")).select("held.*").distinct().groupBy("entity").agg(F.count("*").alias("contexts"))
    holders = scanned.select("doc_id", "text_key", F.explode(F.array_distinct("held.entity")).alias("entity"))
    # No pair has more surroundings than its entity.
    recurring = contexts.filter(F.col("contexts") >= CONTEXTS).join(holders.groupBy("entity").agg(F.count("*").alias("n_entity")), "entity")
    recurring = stored(recurring.select("entity", "n_entity"), f"{folder}/recurring")
    holders = stored(holders.distinct().join(recurring, "entity").select(F.col("doc_id").alias("id"), F.col("text_key").alias("key"), "entity"), f"{folder}/holders")
    same = (F.col("text_key") == F.col("key")) & F.col("doc_id").eqNullSafe(F.col("id"))

    held = scanned.join(holders.groupBy("id", "key").agg(F.collect_list("entity").alias("recurring")), same)
    known = pair_counts(held.select("text", "entities", "recurring")).filter(F.col("contexts") >= CONTEXTS)
    known = known.join(recurring, "entity").join(document_counts(docs), "term").join(F.broadcast(total)).filter("n > n_entity")
    told = F.log2(F.col("n_both") * F.col("n") / (F.col("n_entity") * F.greatest("n_term", "n_both")))
    known = known.withColumn("disclosure", told / F.log2(F.col("n") / F.col("n_entity")))
    telling = stored(known.filter(F.col("disclosure") >= GENERALISE).select("entity", "term", "disclosure"), f"{folder}/telling")

    @F.pandas_udf(TERMS)
    def mark(texts: pd.Series, entities: pd.Series, telling: pd.Series) -> pd.Series:
        out = []
        for text, spans, pairs in zip(texts, entities, telling):
            most: dict[str, float] = {}
            for x in pairs if pairs is not None else ():
                most[x["term"]] = max(x["disclosure"], most.get(x["term"], 0.0))
            words = free_words(text, [(x["kind"], x["first"], x["last"]) for x in spans]) if most else []
            out.append([{"first": a, "last": b, "disclosure": most[word]} for word, a, b in words if word in most])
        return pd.Series(out, dtype=object)

    own = holders.join(telling, "entity").groupBy("id", "key").agg(F.collect_list(F.struct("term", "disclosure")).alias("telling"))
    return scanned.join(own, same, "left").select("doc_id", "text_key", "entities", mark("text", "entities", "telling").alias("terms"))


def sanitise(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``text`` of every row with entities replaced by their kind and
    disclosing terms generalised or removed."""

    @F.pandas_udf("string")
    def clean(texts: pd.Series, entities: pd.Series, terms: pd.Series) -> pd.Series:
        out = []
        for text, own, telling in zip(texts, entities, terms):
            spans = [(x["first"], x["last"], f"[{x['kind']}]") for x in own]
            for x in telling:
                kind = "[number]" if text[x["first"] : x["last"]].isdigit() else "[word]"
                spans.append((x["first"], x["last"], "" if x["disclosure"] >= REMOVE else kind))
            parts, at = [], 0
            for first, last, instead in sorted(spans):
                if first >= at:
                    parts += [text[at:first], instead]
                at = max(at, last)
            out.append("".join([*parts, text[at:]]))
        return pd.Series(out, dtype=object)

    found = find_personal_data(docs).dropDuplicates(["doc_id", "text_key"]).withColumnsRenamed({"doc_id": "id", "text_key": "key"})
    texts = keyed_texts(docs)
    same = (F.col("text_key") == F.col("key")) & F.col("doc_id").eqNullSafe(F.col("id"))
    return texts.join(found, same).select("doc_id", clean("text", "entities", "terms").alias("text"))


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in every row of ``documents``: counts by kind, the spans (kind:first:end) and a checksum of the patterns' own."""
    found = find_personal_data(read_table(spark, data_dir, "documents"))
    written = F.array_join(F.transform("entities", lambda x: F.concat_ws(":", x["kind"], x["first"], x["last"])), ",")
    terms = F.array_join(F.transform("terms", lambda x: F.concat_ws(":", F.lit("term"), x["first"], x["last"])), ",")
    kinds = F.transform("entities", lambda x: x["kind"])
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, kind))).cast("long").alias(f"n_{kind}") for kind in KINDS[:4]]
    both = F.concat_ws(",", F.when(written != "", written), F.when(terms != "", terms))
    return found.select("doc_id", *counts, F.sha2(written, 256).alias("base_sha256"), both.alias("spans"), F.size("terms").cast("long").alias("n_terms"))

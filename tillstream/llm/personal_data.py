"""Personal data in texts: fixed patterns, and identifiers that stand where known ones stand.

Fixed patterns find e-mail addresses, IP addresses, payment cards and phone numbers, and the values given to names
like ``token`` or ``password``. They are the seeds of a bootstrap: the words around them are patterns ("call ...
today"), and other tokens with digits found in the same surroundings may be identifiers too; a number written in several
groups is one token. Numbers that look like a card or an address but fail its check are counterexamples. Patterns and
instances score each other over a few iterations on their graph; instances in reliable patterns are reported as well.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstream.llm.tables import stored, text_column
from tillstream.sources.lake import read_table

#: The kinds that fixed patterns count, and that of credentials.
FIXED = ("email", "ip", "card", "phone")
KINDS = (*FIXED, "secret")
SECRET = len(FIXED)
#: Stands in for the kind of a counterexample.
REFUTED = -1
ITERATIONS = 3
#: A pattern counts from this many different seed values on.
MIN_SEEDS = 3
MIN_CONFIDENCE = 0.7
#: Shortest token that may be an identifier, without punctuation around it.
MIN_LENGTH = 6

LOCAL_PART = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# the look-behind skips starts inside a number, which cannot match where its first digit does not
IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]+){3}")
CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
DIGIT = re.compile("[0-9]")
LETTER = re.compile("[A-Za-z]")
#: A long value behind a colon or equals sign, and the names before it that make it a credential.
ASSIGNED = re.compile(r"[:=]\s{0,3}[\"']?([A-Za-z0-9+/=_.-]{16,})")
NAMED = re.compile(r"(?:password|passwd|secret|token|api[_-]?key|access[_-]?key|private[_-]?key)[\"']?\s{0,3}\Z", re.IGNORECASE)
#: Looks like a card number or an IP address.
CHECKED = re.compile(r"[0-9](?:[ -]?[0-9]){13,18}|[0-9]+(?:\.[0-9]+){3}")
WORD = re.compile(r"[^\x20\x09-\x0D]+")
#: A word that is a number or a group of its digits, between the punctuation around it.
GROUP = re.compile(r"[\"'\[{<]*([+(]*[0-9](?:[0-9()./-]*[0-9)])?)[\"'\]}>.,;:!?]*")
#: Stands for the word before the first and after the last word of a text; no word can hold it.
EDGE = "\n"


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Addresses, found from their ``@`` so that long words without one cost nothing."""
    free, at = 0, text.find("@")
    while at >= 0:
        local = text[free:at]
        start = at - len(local) + len(local.rstrip(LOCAL_PART))
        domain = DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            yield start, domain.end()
        free = domain.end() if domain else at + 1
        at = text.find("@", free)


def _luhn(digits: str) -> bool:
    total = sum(int(d) for d in digits[-1::-2]) + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return total % 10 == 0


def seed_spans(text: str) -> list[tuple[int, int, int]]:
    """Spans of the fixed patterns as ``(start, index of the kind, end)``, in order."""
    found = [(start, 0, end) for start, end in _emails(text)]
    if DIGIT.search(text):
        found += [(m.start(), 1, m.end()) for m in IP.finditer(text) if all(len(p.lstrip("0")) < 4 and int(p.lstrip("0") or 0) <= 255 for p in m[0].split("."))]
        for m in CARD.finditer(text):
            digits = m[0].replace(" ", "").replace("-", "") if 14 <= len(m[0]) <= 37 else ""
            if 14 <= len(digits) <= 19 and _luhn(digits):
                found.append((m.start(), 2, m.end()))
        if "+" in text:
            found += [(m.start(), 3, m.end()) for m in PHONE.finditer(text) if 10 <= sum(c.isdigit() for c in m[0]) <= 15]
    return sorted(found)


def secret_spans(text: str, seeds: list[tuple[int, int, int]]) -> list[tuple[int, int, int]]:
    """Spans of credentials in the form of :func:`seed_spans`, without those that overlap one of ``seeds``."""
    found, at = [], 0
    for m in ASSIGNED.finditer(text):
        start, end = m.span(1)
        if DIGIT.search(m[1]) and LETTER.search(m[1]) and NAMED.search(text, max(0, m.start() - 24), m.start()):
            while at < len(seeds) and seeds[at][2] <= start:
                at += 1
            if at == len(seeds) or seeds[at][0] >= end:
                found.append((start, SECRET, end))
    return found


def written(spans: list[tuple[int, int, int]]) -> str:
    return ",".join(f"{KINDS[kind]}:{start}:{end}" for start, kind, end in spans)


def _bare(word: str) -> tuple[int, int]:
    """Bounds of a token without the punctuation around it; brackets that close inside it belong to it."""
    start = len(word) - len(word.lstrip("\"'([{<.,;:!?"))
    end = max(start, len(word.rstrip("\"')]}>.,;:!?")))
    opened = word.count("(", start, end) - word.count(")", start, end)
    return start - (opened < 0 and word[start - 1:start] == "("), end + (opened > 0 and word[end:end + 1] == ")")


def _number_end(text: str, words: list[tuple[int, int]], i: int, limit: int) -> int:
    """Index of the last word of the number that starts with word ``i``: groups of digits with only spaces between."""
    group = GROUP.fullmatch(text, *words[i])
    while group and group.end(1) == group.end() and i + 1 < len(words) and words[i + 1][1] <= limit:
        group = GROUP.fullmatch(text, *words[i + 1])
        if not group or group.start(1) > group.start() or text[words[i][1]:group.start()].strip(" "):
            break
        i += 1
    return i


def _digest(text: str) -> int:
    return int.from_bytes(hashlib.blake2b(text.encode("utf-8", "surrogatepass"), digest_size=8).digest(), "little", signed=True)


def _patterns(around: list[str], value: str) -> list[int]:
    """Digests of the patterns of a value between two words on each side.

    They are the next words on both sides, and both words of one side with whether the value has letters.
    """
    form = "code" if LETTER.search(value) else "number"
    sides = [("before", *around[:2], form), ("after", *around[2:], form)]
    return [_digest("\0".join(p)) for p in [("between", *around[1:3])] + [side for side in sides if EDGE not in side]]


def mentions(text: str, seeds: list[tuple[int, int, int]]) -> list[dict]:
    """Seeds and other tokens with digits, each with digests of its value and of its patterns."""
    if not seeds and not DIGIT.search(text):
        return []
    out, words, next_seed = [], [(m.start(), m.end()) for m in WORD.finditer(text)], 0
    i = 0
    while i < len(words):
        start, end = words[i]
        while next_seed < len(seeds) and seeds[next_seed][2] <= start:
            next_seed += 1
        first, kind = i, None
        if next_seed < len(seeds) and seeds[next_seed][0] < end:
            start, kind, end = seeds[next_seed]
            while i + 1 < len(words) and words[i + 1][0] < end:
                i += 1
        else:
            i = _number_end(text, words, i, seeds[next_seed][0] if next_seed < len(seeds) else len(text))
            end = words[i][1]
            a, b = _bare(text[start:end])
            start, end = start + a, start + b
        if kind is not None or end - start >= MIN_LENGTH and DIGIT.search(text, start, end):
            value = text[start:end]
            around = [text[slice(*words[j])].lower() if 0 <= j < len(words) else EDGE for j in (first - 2, first - 1, i + 1, i + 2)]
            out.append({"start": start, "end": end, "kind": REFUTED if kind is None and CHECKED.fullmatch(value) else kind,
                        "patterns": _patterns(around, value), "value": _digest(value)})
        i += 1
    return out


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    found_type = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64()), ("kind", pa.int32()),
                                     ("patterns", pa.list_(pa.int64())), ("value", pa.int64())]))
    for batch in batches:
        for at in range(0, batch.num_rows, 512):
            part = batch.slice(at, 512)
            texts = [text or "" for text in part["text"].to_pylist()]
            seeds = [seed_spans(text) for text in texts]
            base = [written(spans) for spans in seeds]
            known = [sorted(spans + secret_spans(text, spans)) for text, spans in zip(texts, seeds)]
            yield pa.RecordBatch.from_arrays(
                [part["doc_id"], *[pa.array([sum(s[1] == k for s in spans) for spans in seeds], pa.int64()) for k in range(len(FIXED))],
                 pa.array([hashlib.sha256(b.encode()).hexdigest() for b in base]), pa.array([written(spans) for spans in known]),
                 pa.array([mentions(text, spans) for text, spans in zip(texts, known)], found_type)],
                names=["doc_id", *[f"n_{k}" for k in FIXED], "base_sha256", "known", "found"])


_SCAN = ("doc_id long, " + ", ".join(f"n_{k} long" for k in FIXED) + ", base_sha256 string, known string, "
         "found array<struct<start: long, end: long, kind: int, patterns: array<long>, value: long>>")


def score_instances(mentioned: DataFrame) -> DataFrame:
    """Instances that a reliable pattern holds: ``value``, ``kind`` and ``score``.

    ``mentioned`` has ``pattern``, ``value`` and ``kind`` (null for tokens that are no seeds). The confidence of a
    pattern is the mean score of its different instances, where seeds have 1 and counterexamples 0; any other
    instance is as sure as its best pattern. Each pattern stands for the kind of most of its seeds. Credentials are
    returned too, since they may stand elsewhere without their name.
    """
    edges = stored(mentioned.groupBy("pattern", "value").agg(F.max("kind").alias("kind")), "personal-data")
    secrets = edges.filter(F.col("kind") == SECRET).select("value", "kind", F.lit(1.0).alias("score"))
    per_kind = edges.filter("kind >= 0").groupBy("pattern", "kind").count()
    trusted = (per_kind.groupBy("pattern").agg(F.sum("count").alias("seeds"), F.max_by("kind", F.struct("count", "kind")).alias("stands_for"))
               .filter(F.col("seeds") >= MIN_SEEDS).drop("seeds"))
    edges = stored(edges.join(trusted, "pattern"), "personal-data")
    fixed = F.when(F.max("kind") >= 0, 1.0).when(F.max("kind") == REFUTED, 0.0)
    scores = edges.groupBy("value").agg(F.coalesce(fixed, F.lit(0.0)).alias("score"))
    for _ in range(ITERATIONS):
        confidence = edges.join(scores, "value").groupBy("pattern").agg(F.avg("score").alias("confidence"))
        scores = stored(edges.join(confidence, "pattern").groupBy("value").agg(
            F.coalesce(fixed, F.max("confidence")).alias("score"), F.max_by("stands_for", F.struct("confidence", "stands_for")).alias("stands_for"),
            F.max("kind").alias("known")), "personal-data")
    found = scores.filter(F.col("known").isNull() & (F.col("score") >= MIN_CONFIDENCE)).select("value", F.col("stands_for").alias("kind"), "score")
    return found.unionByName(secrets).groupBy("value").agg(F.max("kind").alias("kind"), F.max("score").alias("score"))


def personal_data(docs: DataFrame) -> DataFrame:
    """Personal data in each text.

    Returns one row per row of ``docs``: ``doc_id``, the matches of each fixed pattern, ``base_sha256`` of these
    matches as written, ``spans``: they, credentials and discovered identifiers as ``kind:start:end`` in code points, in
    order, joined by commas, and ``n_spans``. Null and empty texts have none. Repeated rows give equal rows; equal values
    count once as evidence. Columns other than ``doc_id`` and ``text`` are ignored.
    """
    scanned = stored(text_column(docs).mapInArrow(_scan, _SCAN).withColumn("row_id", F.monotonically_increasing_id()), "personal-data")
    mentioned = scanned.select("row_id", F.explode("found").alias("m")).select("row_id", "m.*")
    discovered = score_instances(mentioned.select(F.explode("patterns").alias("pattern"), "value", "kind"))
    names = F.array(*map(F.lit, KINDS))
    added = (mentioned.filter("kind is null").drop("kind").join(discovered, "value")
             .groupBy("row_id").agg(F.collect_list(F.struct("start", "kind", F.concat_ws(":", names[F.col("kind")], "start", "end").alias("span"))).alias("added")))
    known = F.transform(F.filter(F.split("known", ","), lambda s: s != ""), lambda s: F.struct(
        F.split(s, ":")[1].cast("long").alias("start"), (F.array_position(names, F.split(s, ":")[0]) - 1).cast("int").alias("kind"), s.alias("span")))
    every = F.array_sort(F.array_distinct(F.concat(known, F.coalesce("added", F.slice(known, 1, 0)))))
    return (scanned.join(added, "row_id", "left").withColumn("every", every)
            .select("doc_id", *[f"n_{k}" for k in FIXED], "base_sha256", F.array_join(F.transform("every", lambda s: s["span"]), ",").alias("spans"),
                    F.size("every").cast("long").alias("n_spans")))


def document_personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Personal data in all ``documents``."""
    return personal_data(read_table(spark, root, "documents"))

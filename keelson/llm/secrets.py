"""Finding and masking secrets in texts with column expressions only.

Two sources of spans:

* rules: assignments of a value to a password-like name, access key ids and long
  hexadecimal runs, as leftmost non-overlapping matches of each rule;
* entropy: a window slides over every long unbroken string that mixes letters and
  digits, or is hexadecimal.  The counts of the characters in the window are
  updated by the one that enters and the one that leaves.  A string whose window
  reaches its class's entropy is a secret, unless the allow-list names it or a
  rule has found it already.

Positions are code points, the end exclusive.  A null text counts as empty.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# kind, pattern, the group that must be long enough (0: the whole match), its least length
RULES = [
    ("assign", r"(?i:(?:password|passwd|secret|token|api_?key)[\"']?\x20*[:=]\x20*[\"']?([a-z0-9+/_.=-]+))", 1, 8),
    ("access", r"AKIA[A-Z0-9]+", 0, 16),
    ("hex", r"[0-9a-f]{32,}", 0, 32),
]
KIND_ORDER = ["assign", "access", "hex", "entropy"]

# Harmless strings of high entropy: UUIDs, integrity digests, data URIs' type names, placeholders.
ALLOWED = (r"(?i)^[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}$"
           r"|^sha(1|256|384|512)[-_]|example|placeholder|^(?:x+|0+|(?:0?123456789)++0?)$")

# Paths, slugs and names: words, numbers and numbered words, with separators between them.  Repeated
# groups are possessive: others are matched by recursion, which long strings take beyond the stack.
_PART = r"(?:[A-Z]?[a-z]++(?:[A-Z][a-z]{2,}+)*+[0-9]*+|[A-Z]++[0-9]*+|[0-9]++[a-z]{0,2}+)"
WORDY = rf"^[+/_=-]*+{_PART}(?:[+/_=-]++{_PART})*+[+/_=-]*+$"


@dataclass(frozen=True)
class EntropyRule:
    """A character class, the letters of which its strings must hold one besides a digit, and the least bits per character."""
    charset: str
    letters: str
    bits: float


# The limits lie below nearly all random keys of a class: fewer different characters repeat more often.
CLASSES = [
    EntropyRule(r"^[0-9a-fA-F]+$", "[a-fA-F]", 3.0),
    EntropyRule(r"^[a-z0-9+/_=-]+$", "[a-z]", 3.3),
    EntropyRule(r"^[A-Z0-9+/_=-]+$", "[A-Z]", 3.3),
    EntropyRule(r"^[A-Za-z0-9+/_=-]+$", "[A-Za-z]", 3.6),
]
WINDOW = 20
CANDIDATE = r"[A-Za-z0-9+/_=-]{20,}"


def _located(text: Column, pattern: str) -> Column:
    """Matches of ``pattern`` in order, each with the text between it and the match before."""
    whole = r"\G((?s:.*?))(" + pattern + ")"
    gaps = F.regexp_extract_all(text, F.lit(whole), F.lit(1))
    found = F.regexp_extract_all(text, F.lit(whole), F.lit(2))
    return F.arrays_zip(gaps.alias("gap"), found.alias("found"))


def _spans(text: Column, kind: str, pattern: str, keep) -> Column:
    """Spans (start, kind's rank, end) of the matches for which ``keep(match)`` holds."""
    empty = F.array().cast("array<struct<start:int,rank:int,end:int,word:string>>")
    rank = KIND_ORDER.index(kind)

    def step(state, match):
        start = state["at"] + F.char_length(match["gap"])
        end = start + F.char_length(match["found"])
        span = F.struct(start.alias("start"), F.lit(rank).alias("rank"), end.alias("end"),
                        match["found"].alias("word"))
        return F.struct(end.alias("at"), F.when(keep(match["found"]), F.array_append(state["spans"], span))
                        .otherwise(state["spans"]).alias("spans"))

    found = F.aggregate(_located(text, pattern), F.struct(F.lit(0).alias("at"), empty.alias("spans")), step,
                        lambda state: state["spans"])
    return F.when(F.regexp_like(text, F.lit(pattern)), found).otherwise(empty)


def _bound(value: Column, use) -> Column:
    """``use(value)`` with ``value`` worked out once, however often ``use`` refers to it."""
    return F.get(F.transform(F.array(value), use), 0)


def peak_entropy(word: Column, window: int = WINDOW) -> Column:
    """The highest Shannon entropy, in bits per character, of any ``window`` characters of ``word``.

    ``total`` is the sum of c * log2(c) over the counts c of the characters in the
    window.  Each step changes it by the character that enters and the one that leaves.
    """
    weigh = lambda c: F.when(c > 1, c * F.log2(c.cast("double"))).otherwise(F.lit(0.0))

    def step(state, move):
        enters, leaves = move["enters"], move["leaves"]
        more, fewer = F.get(state["counts"], enters), F.get(state["counts"], leaves)
        same = F.coalesce(enters == leaves, F.lit(False))
        counts = F.transform(state["counts"], lambda c, k: c + (k == enters).cast("int")
                             - F.coalesce((k == leaves).cast("int"), F.lit(0)))
        change = (weigh(more + 1) - weigh(more)
                  + F.when(leaves.isNotNull(), weigh(fewer - 1) - weigh(fewer)).otherwise(F.lit(0.0)))
        total = state["total"] + F.when(same, F.lit(0.0)).otherwise(change)
        return F.struct((state["seen"] + 1).alias("seen"), counts.alias("counts"), total.alias("total"),
                        F.when(state["seen"] >= window - 1, F.least(state["least"], total))
                        .otherwise(state["least"]).alias("least"))

    def slide(chars, letters):
        codes = F.transform(chars, lambda c: F.array_position(letters, c).cast("int") - 1)
        return _bound(codes, lambda codes: F.aggregate(
            F.arrays_zip(codes.alias("enters"), F.slice(F.concat(F.array_repeat(F.lit(None).cast("int"), window), codes), 1, F.size(codes))
                         .alias("leaves")),
            F.struct(F.lit(0).alias("seen"), F.transform(letters, lambda _: F.lit(0)).alias("counts"),
                     F.lit(0.0).alias("total"), F.lit(float("inf")).alias("least")),
            step, lambda state: F.log2(F.lit(float(window))) - state["least"] / window))

    return _bound(F.split(word, ""), lambda chars: _bound(F.array_distinct(chars), lambda letters: slide(chars, letters)))


def _random_looking(word: Column) -> Column:
    """Whether a string reaches the entropy of its character class and is not allowed."""
    least = F.lit(None).cast("double")
    for rule in reversed(CLASSES):
        least = F.when(word.rlike(rule.charset) & word.rlike(rule.letters) & word.rlike("[0-9]"), F.lit(rule.bits)).otherwise(least)
    return F.when(least.isNull() | word.rlike(ALLOWED) | word.rlike(WORDY), F.lit(False)).otherwise(peak_entropy(word) >= least)


def find_secrets(docs: DataFrame, text_col: str = "text", rules_col: str = "rule_spans", all_col: str = "secret_spans") -> DataFrame:
    """Append ``rule_spans`` and ``secret_spans``, both ordered by start and then kind.

    A span is (start, rank, end, word), rank being the place of its kind in
    KIND_ORDER.  ``secret_spans`` adds the entropy spans to those of the rules.
    Every row is kept; columns of these names are replaced.  The time taken is
    in proportion to the length of a text, also for one unbroken string.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    rules = [_spans(text, kind, pattern, lambda w, p=pattern, g=group, n=least:
                    F.char_length(F.regexp_extract(w, p, g)) >= n)
             for kind, pattern, group, least in RULES]
    out = docs.withColumn(rules_col, F.array_sort(F.concat(*rules)))
    extra = F.filter(_spans(text, "entropy", CANDIDATE, _random_looking),
                     lambda s: ~F.exists(rules_col, lambda r: (r["start"] < s["end"]) & (s["start"] < r["end"])))
    return out.withColumn(all_col, F.array_sort(F.concat(rules_col, extra)))


def mask_secrets(docs: DataFrame, text_col: str = "text", mask: str = "[secret]") -> DataFrame:
    """Replace every secret by ``mask`` and leave all other text, rows and columns as they are."""
    text = F.col(text_col)

    def step(state, span):
        between = F.substring(text, state["at"] + 1, F.greatest(span["start"] - state["at"], F.lit(0)))
        new = span["start"] >= state["at"]
        return F.struct(F.greatest(span["end"], state["at"]).alias("at"),
                        F.when(new, F.concat(state["text"], between, F.lit(mask))).otherwise(state["text"])
                        .alias("text"))

    masked = F.aggregate("_secret_spans", F.struct(F.lit(0).alias("at"), F.lit("").alias("text")), step,
                         lambda state: F.concat(state["text"], F.substring(text, state["at"] + 1, F.length(text))))
    found = find_secrets(docs, text_col, "_rule_spans", "_secret_spans")
    return (found.withColumn(text_col, F.when(F.size("_secret_spans") > 0, masked).otherwise(text))
            .select(*docs.columns))


def span_list(spans: Column) -> Column:
    """Spans as text: kind:start:end, comma-joined."""
    kinds = F.array(*map(F.lit, KIND_ORDER))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(kinds, s["rank"]), s["start"], s["end"])),
                        ",")


def secret_report(docs: DataFrame) -> DataFrame:
    """One row per document: counts per rule, a digest of the rules' spans and all spans."""
    of = lambda kind: F.size(F.filter("rule_spans", lambda s: s["rank"] == KIND_ORDER.index(kind))).cast("long")
    return find_secrets(docs.select("doc_id", "text")).select(
        "doc_id", of("assign").alias("n_assign"), of("access").alias("n_access"), of("hex").alias("n_hex"),
        F.sha2(span_list(F.col("rule_spans")), 256).alias("base_sha256"),
        span_list(F.col("secret_spans")).alias("spans"))

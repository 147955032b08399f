"""Secret scan: known forms of secrets, and strings that are too random for text.

Long strings without spaces go through a battery of randomness tests over the
alphabet of their inferred encoding: whether all characters are equally
frequent (chi-squared), whether high and low characters alternate as often as
they should (runs), and whether neighbours are related (serial correlation).
Ordinary text fails at least one of them, a key or token passes all.

A short string of ordinary text can pass by luck, so each encoding has a
smallest length at which text is told apart. Among the strings of similar
length, those rejected as text are chosen so that few real secrets are
rejected with them (the step-up procedure for the false discovery rate).

Only built-in functions are used, so everything runs inside the JVM.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from brandcast.llm.common import whole_text

ASSIGN = (r"""((?i)password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
          r"([A-Za-z0-9+/_.=-]+)")
ACCESS = r"AKIA[A-Z0-9]{16,}"
HEX = r"[0-9a-f]{24,}"
RANDOM = r"[A-Za-z0-9+/_-]{20,}"
KINDS = ("assign", "access", "hex", "random")

DIGITS, LOWER, UPPER = "0123456789", "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
#: Encodings by the characters that a string has; the first that fits counts.
#: Strings of digits alone are numbers and are not tested.
ENCODINGS = (DIGITS + "abcdef", DIGITS + "ABCDEF", LOWER, UPPER, DIGITS + LOWER, DIGITS + UPPER,
             DIGITS + UPPER + LOWER, DIGITS + UPPER + LOWER + "+/_-")
#: Chance that two letters of ordinary text are the same.
SAME_LETTER = 0.065
#: Share of real secrets among the strings rejected as text, at most.
FALSE_DISCOVERIES = 0.01
#: Steps of the p-values' scale for each halving, and the last step.
STEPS, LAST_STEP = 4, 400
BLOCK = 256


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, also inside other lambdas."""
    return F.element_at(F.transform(F.array(value), use), 1)


def total(numbers: Column) -> Column:
    return F.aggregate(numbers, F.lit(0).cast("double"), lambda s, x: s + x)


def running_sums(numbers: Column) -> Column:
    """Sums of the first 1, 2, ... numbers; blocks keep the work near linear."""
    def of(values: Column) -> Column:
        blocks = F.sequence(F.lit(0), F.floor((F.size(values) - 1) / BLOCK).cast("int"))
        block = lambda b, size: F.slice(values, b * BLOCK + 1, size)
        return let(F.transform(blocks, lambda b: total(block(b, F.lit(BLOCK)))), lambda sums: F.flatten(
            F.transform(blocks, lambda b: let(total(F.slice(sums, F.lit(1), b)), lambda before: F.transform(
                F.sequence(F.lit(1), F.least(F.lit(BLOCK), F.size(values) - b * BLOCK)),
                lambda k: before + total(block(b, k)))))))
    return F.when(F.size(numbers) > 0, let(numbers, of)).otherwise(F.array().cast("array<double>"))


def matches(text: Column, pattern: str, group: int = 0) -> Column:
    """Leftmost matches that do not overlap, as (start, end, found): positions
    in code points, the end exclusive, and the text of ``group``."""
    spans = let(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), lambda hits: let(
        F.slice(F.split(text, pattern, -1), F.lit(1), F.size(hits)), lambda gaps: let(
            running_sums(F.zip_with(gaps, hits, lambda g, h: (F.length(g) + F.length(h)).cast("double"))),
            lambda ends: F.zip_with(hits, ends, lambda h, e: F.struct(
                (e.cast("long") - F.length(h)).alias("start"), e.cast("long").alias("end"))))))
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(group))
    both = F.zip_with(spans, found, lambda s, f: F.struct(
        s["start"].alias("start"), s["end"].alias("end"), f.alias("found")))
    return F.when(text.rlike(pattern), both).otherwise(
        F.array().cast("array<struct<start:bigint,end:bigint,found:string>>"))


def upper_tail(value: Column) -> Column:
    """Chance of a normal value above ``value``, within a few percent."""
    tail = lambda x: 0.5 * F.exp(-0.717 * x - 0.416 * x * x)
    return let(value, lambda z: F.when(z > 0, tail(z)).otherwise(1 - tail(-z)))


def shortest(alphabet: str) -> int:
    """Length from which text in this alphabet fails the frequency test in all
    but a percent of cases."""
    size = len(alphabet)
    same = SAME_LETTER if size > 16 else 2.4 / size
    return max(20, math.ceil(4 * math.sqrt(2 * (size - 1)) / (size * same - 1)))


def _encoding(token: Column) -> Column:
    """The alphabet of ``token``; NULL for numbers and strings too short to judge."""
    alphabet = F.lit(None).cast("string")
    for letters in reversed(ENCODINGS):
        alphabet = F.when(token.rlike(f"^[{letters}]+$"), F.when(
            F.length(token) >= shortest(letters), F.lit(letters))).otherwise(alphabet)
    return F.when(~token.rlike("^[0-9]+$"), alphabet)


def p_value(token: Column, alphabet: Column) -> Column:
    """Chance that a random string over ``alphabet`` looks as uneven as ``token``:
    the least of the three tests' chances, times three."""
    size, n = F.length(alphabet).cast("double"), F.length(token).cast("double")
    freedom = size - 1
    squares = total(F.transform(F.split(alphabet, ""), lambda c: F.pow(
        F.length(token) - F.length(F.replace(token, c, F.lit(""))), F.lit(2.0))))
    spread = 2 / (9 * freedom)
    frequency = upper_tail(
        (F.pow((size / n * squares - n) / freedom, F.lit(1 / 3)) - 1 + spread) / F.sqrt(spread))

    def order(codes: Column) -> Column:
        pairs = lambda use: total(F.zip_with(F.slice(codes, F.lit(2), F.size(codes) - 1),
                                             F.slice(codes, F.lit(1), F.size(codes) - 1), use))
        turns = pairs(lambda x, y: F.when((x > 0) == (y > 0), 0.0).otherwise(1.0))
        runs = F.abs(turns - (n - 1) / 2) / (F.sqrt(n - 1) / 2)
        serial = F.abs(pairs(lambda x, y: x * y)) / ((size * size - 1) / 12 * F.sqrt(n - 1))
        return 2 * upper_tail(F.greatest(runs, serial))

    codes = F.transform(F.split(token, ""), lambda c: F.instr(alphabet, c) - 1 - freedom / 2)
    return F.least(F.lit(1.0), 3 * F.least(frequency, let(codes, order)))


def _tested(text: Column) -> Column:
    """All strings long enough to be judged: start, end, the band of similar
    lengths, and the step of the p-value (higher: less random)."""
    def judge(m: Column) -> Column:
        p = let(_encoding(m["found"]), lambda a: F.when(a.isNotNull(), p_value(m["found"], a)))
        step = let(p, lambda x: F.when(x.isNotNull(), F.least(F.lit(LAST_STEP), F.floor(
            -STEPS * F.log2(F.greatest(x, F.lit(1e-300)))))))
        return F.struct(m["start"].alias("start"), m["end"].alias("end"),
                        F.floor(F.log2(m["end"] - m["start"])).cast("int").alias("band"),
                        step.cast("int").alias("step"))
    return F.filter(F.transform(matches(text, RANDOM), judge), lambda t: t["step"].isNotNull())


def text_steps(docs: DataFrame, text: str = "text") -> dict[int, int]:
    """For each band of lengths, the step from which strings are held for text.

    The whole table's strings are counted by band and step, at most a few
    thousand numbers, and the step-up procedure runs on the counts.
    """
    # explode() would add a filter that tests every string a second time.
    found = (docs.select(F.explode_outer(_tested(whole_text(text))).alias("t"))
             .groupBy("t.band", "t.step").count().where("band IS NOT NULL"))
    worse = Window.partitionBy("band").orderBy(F.desc("step"))
    rejected = (found.withColumn("beyond", F.sum("count").over(worse))
                .withColumn("all", F.sum("count").over(Window.partitionBy("band")))
                .where(F.pow(F.lit(2.0), -F.col("step") / STEPS) * F.col("all")
                       <= FALSE_DISCOVERIES * F.col("beyond")))
    return {r.band: r.step for r in rejected.groupBy("band").agg(F.min("step").alias("step")).collect()}


def find_secrets(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with ``secrets``: an array of (start, rank, kind, end) by start.

    Kinds, in order of rank: ``assign`` (a password, token or key that is
    assigned), ``access`` (an access key id), ``hex`` (a long hexadecimal
    string) and ``random`` (a string that passes the randomness tests and does
    not overlap any of the others). Positions are code points, the end
    exclusive. Whole texts are read; a NULL or empty text has no secrets. A
    column of ``docs`` named ``secrets`` is replaced.
    """
    limits = text_steps(docs, text)
    whole = whole_text(text)

    def spans(found: Column, kind: str) -> Column:
        return F.transform(found, lambda m: F.struct(
            m["start"].alias("start"), F.lit(KINDS.index(kind)).alias("rank"),
            F.lit(kind).alias("kind"), m["end"].alias("end")))

    known = F.concat(
        spans(F.filter(matches(whole, ASSIGN, 2), lambda m: F.length(m["found"]) >= 6), "assign"),
        spans(matches(whole, ACCESS), "access"), spans(matches(whole, HEX), "hex"))
    tests = _tested(whole)

    def random_enough(t: Column) -> Column:
        rejected = F.lit(False)
        for band, step in limits.items():
            rejected = rejected | ((t["band"] == band) & (t["step"] >= step))
        return ~rejected

    both = let(known, lambda base: F.concat(base, F.filter(
        spans(F.filter(tests, random_enough), "random"),
        lambda s: ~F.exists(base, lambda b: (b["start"] < s["end"]) & (s["start"] < b["end"])))))
    return docs.drop("secrets").withColumn("secrets", F.array_sort(both))


def without_secrets(docs: DataFrame, mask: str = "[SECRET]") -> DataFrame:
    """``docs`` with every secret in ``text`` replaced by ``mask``.

    Overlapping secrets get one mask. ``n_chars`` follows the new text. A NULL
    text stays NULL. All columns of ``docs`` are kept, whatever their names.
    """
    def cut(state: Column, s: Column) -> Column:
        gap = F.substring(F.col("text"), (state["at"] + 1).cast("int"),
                          (s["start"] - state["at"]).cast("int"))
        return F.when(s["start"] >= state["at"], F.struct(
            s["end"].alias("at"), F.concat(state["done"], gap, F.lit(mask)).alias("done"))).otherwise(
            F.struct(F.greatest(state["at"], s["end"]).alias("at"), state["done"].alias("done")))

    own = {c: f"`{c.replace('`', '``')}`" for c in docs.columns}
    found = find_secrets(docs.select("text", F.struct(*own.values()).alias("_row")))
    masked = F.aggregate("secrets", F.struct(F.lit(0).cast("long").alias("at"), F.lit("").alias("done")), cut,
                         lambda s: F.concat(s["done"], F.substring(
                             F.col("text"), (s["at"] + 1).cast("int"), F.length("text"))))
    changed = F.size("secrets") > 0
    text = F.when(changed, masked).otherwise(F.col("text"))
    kept = {c: F.col("_row")[c] for c in docs.columns} | {"text": F.col("text")}
    if "n_chars" in kept:
        kept["n_chars"] = F.when(F.col("_changed"), F.length("text").cast("long")).otherwise(kept["n_chars"])
    return (found.select("_row", changed.alias("_changed"), text.alias("text"))
            .select(*[value.alias(c) for c, value in kept.items()]))

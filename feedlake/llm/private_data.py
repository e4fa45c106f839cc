"""Personal data in texts, and the words around it that give it away.

Patterns find addresses and numbers.  Corpus statistics then say how strongly a
word near such a value reveals it: a word that hardly occurs without the value
would let a reader restore it from the sanitised text."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlake.llm.common import small_side, spread_join
from feedlake.sources.tables import read_table

#: Patterns by kind, in the order of results.  Possessive repeats and the condition
#: on where a match may start keep the time linear on long runs of characters.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?+[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
_PART_TO_255 = r"0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{1,2})"
_WORD = r"[\p{L}\p{N}]{3,}+"
_SPANS = "array<struct<start:int,end:int,value:string>>"


def _bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with the value worked out once however often it is used."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _in_slices(items: Column, kind: str, work: Callable[[Column, Column], Column], at: Column | None = None,
               sizes: tuple[int, ...] = (4096, 64)) -> Column:
    """What ``work(at, slice)`` gives for slices of an array, one after another, put together: a
    struct of ``at``, where the next slice goes on, and ``out``, an array of ``kind``.

    Adding to an array copies it, so one pass over a long list would take time with the
    square of its length.  Large slices are cut into small ones."""
    at = F.lit(0) if at is None else at
    if not sizes:
        return work(at, items)
    size, *smaller = sizes

    def fold(items: Column) -> Column:
        def add(done: Column, nth: Column) -> Column:
            part = F.slice(items, nth * size + 1, size)
            return F.concat(done, F.array(_in_slices(part, kind, work, F.element_at(done, -1)["at"], tuple(smaller))))

        slices = F.filter(F.sequence(F.lit(0), F.floor(F.size(items) / size).cast("int")), lambda nth: nth * size < F.size(items))
        return F.aggregate(slices, F.array(F.struct(at.alias("at"), F.array().cast(kind).alias("out"))), add,
                           lambda done: F.struct(F.element_at(done, -1)["at"].alias("at"),
                                                 F.flatten(F.transform(done, lambda part: part["out"])).alias("out")))

    return _bound(items, fold)


def matches(text: Column, pattern: str) -> Column:
    """Spans of all matches from left to right, in code points, end exclusive: the
    text between matches gives their places."""
    between = F.split(text, pattern, -1)
    values = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    steps = F.arrays_zip(F.slice(between, F.lit(1), F.size(values)).alias("gap"), values.alias("value"))

    def add(done: Column, step: Column) -> Column:
        start = done["at"] + F.length(step["gap"])
        end = start + F.length(step["value"])
        span = F.struct(start.alias("start"), end.alias("end"), step["value"].alias("value"))
        return F.struct(end.alias("at"), F.concat(done["out"], F.array(span)).alias("out"))

    def place(at: Column, part: Column) -> Column:
        return F.aggregate(part, F.struct(at.alias("at"), F.array().cast(_SPANS).alias("out")), add)

    return F.when(F.rlike(text, F.lit(pattern)), _in_slices(steps, _SPANS, place)["out"]).otherwise(F.array().cast(_SPANS))


def _passes_luhn(digits: Column) -> Column:
    def add(total: Column, place: Column) -> Column:
        digit = F.substring(digits, -place, F.lit(1)).cast("int")
        doubled = F.when(digit > 4, 2 * digit - 9).otherwise(2 * digit)
        return total + F.when(place % 2 == 0, doubled).otherwise(digit)

    return F.aggregate(F.sequence(F.lit(1), F.length(digits)), F.lit(0), add) % 10 == 0


def base_spans(text: Column, kind: str) -> Column:
    """Personal data of one kind; matches that fail the kind's check are dropped."""

    def is_valid(span: Column) -> Column:
        digits = F.regexp_replace(span["value"], "[^0-9]", "")
        return {"email": F.lit(True),
                "ip": F.rlike(span["value"], F.lit(rf"^{_PART_TO_255}(?:\.{_PART_TO_255}){{3}}$")),
                "card": F.when(F.length(digits).between(13, 19), _passes_luhn(digits)).otherwise(False),
                "phone": F.length(digits).between(9, 15)}[kind]

    found = F.filter(matches(text, PATTERNS[kind]), is_valid)
    may_have = {"email": F.contains(text, F.lit("@")), "phone": F.contains(text, F.lit("+"))}.get(kind)
    return found if may_have is None else F.when(may_have, found).otherwise(F.array().cast(_SPANS))


def _words(text: Column) -> Column:
    return F.array_distinct(F.regexp_extract_all(F.lower(text), F.lit(_WORD), F.lit(0)))


def revealing_terms(spanned: DataFrame, least_texts: int, disclosure: float, least_bits: float) -> DataFrame:
    """``text_hash`` and ``terms`` for texts with personal values: the words that reveal one of
    them, each with its ``disclosure``.

    Disclosure is the pointwise mutual information of term and value over the
    information of the value itself: 1 if the term never occurs without the value.
    It is counted in documents, over whole texts.  Copies of a text are no evidence, so
    pairs in fewer than ``least_texts`` different texts say nothing.  Nor do those that chance
    brings about: the texts' evidence must exceed what singles out a document by
    ``least_bits``, so a word that is rare needs more texts beside a frequent value."""
    text = F.coalesce("doc.text", F.lit(""))
    values = F.concat(*(F.transform(f"_{kind}", lambda s, kind=kind: F.xxhash64(F.lit(kind), F.lower(s["value"])))
                        for kind in PATTERNS))
    held = (spanned.where(" OR ".join(f"size(_{kind}) > 0" for kind in PATTERNS))
            .select("text_hash", F.array_distinct(values).alias("entities"), _words(text).alias("words"))
            .groupBy("text_hash").agg(F.count(F.lit(1)).alias("docs"), F.first("entities").alias("entities"),
                                      F.first("words").alias("words")).checkpoint())
    total = float(spanned.count() or 1)

    def told(both: Column | str, with_term: Column | str) -> Column:
        both, with_term = (F.col(c) if isinstance(c, str) else c for c in (both, with_term))
        own = F.log2(F.lit(total) / F.col("with_entity"))
        return F.when(own > 0, F.log2(both * total / (with_term * F.col("with_entity"))) / own).otherwise(0.0)

    def recurring(items: str, item: str, out: str) -> tuple[DataFrame, DataFrame]:
        places = held.select("text_hash", "docs", F.explode(items).alias(item))
        often = (places.groupBy(item).agg(F.sum("docs").alias(out), F.count(F.lit(1)).alias("_texts"))
                 .where(F.col("_texts") >= least_texts).drop("_texts").checkpoint())
        return places, spread_join(places, often, [item])

    entities, often_entities = recurring("entities", "entity", "with_entity")
    _, often_terms = recurring("words", "term", "near_values")
    # A term is in at least the texts that have it beside any value.  Pairs that fail by that
    # count fail by the whole one too, so common words are left out before pairs are counted.
    most = F.least("with_entity", "near_values")
    frequent = often_entities.groupBy("text_hash").agg(F.max("with_entity").alias("with_entity"))
    rare_terms = (often_terms.join(frequent, "text_hash").where(told(most, "near_values") >= disclosure).drop("with_entity", "docs"))
    bits = F.col("different") * F.log2(F.lit(total) / F.col("with_entity"))
    pairs = (often_entities.join(rare_terms, "text_hash").where(told(most, "near_values") >= disclosure)
             .groupBy("entity", "term").agg(F.sum("docs").alias("both"), F.count(F.lit(1)).alias("different"),
                                            F.first("with_entity").alias("with_entity"), F.first("near_values").alias("near_values"))
             .where((F.col("different") >= least_texts) & (told("both", "near_values") >= disclosure)
                    & (bits >= F.log2(F.lit(total)) + least_bits)).checkpoint())
    wanted = small_side(pairs.select("term").distinct().checkpoint())
    counts = (spanned.select(F.explode(_words(text)).alias("term")).join(wanted, "term", "left_semi")
              .groupBy("term").agg(F.count(F.lit(1)).alias("with_term")))
    revealing = (pairs.join(counts, "term").select("entity", "term", told("both", "with_term").alias("disclosure"))
                 .where(F.col("disclosure") >= disclosure)
                 .groupBy("entity").agg(F.collect_list(F.struct("term", "disclosure")).alias("terms")).checkpoint())
    # A text need not hold all these terms; those that it lacks have no place in it.
    return (spread_join(entities, revealing, ["entity"]).select("text_hash", F.explode("terms").alias("t"))
            .groupBy("text_hash", "t.term").agg(F.max("t.disclosure").alias("disclosure"))
            .groupBy("text_hash").agg(F.collect_list(F.struct("term", "disclosure")).alias("terms")))


def find_private_data(docs: DataFrame, least_texts: int = 3, disclosure: float = 0.95, least_bits: float = 10) -> DataFrame:
    """``docs`` with a column of spans per kind of personal data (``_email``, ``_ip``,
    ``_card``, ``_phone``) and ``_term``: words that reveal one of these values with
    their ``disclosure``, if it reaches the threshold.

    Null texts count as empty.  Rows that share a text get the same spans.  An
    empty table gives an empty result.  Columns of these names are replaced."""
    new = [f"_{kind}" for kind in [*PATTERNS, "term"]]
    kept = [c for c in docs.columns if c not in new]
    text = F.coalesce("doc.text", F.lit(""))
    spanned = docs.select(F.struct(*kept).alias("doc")).withColumns(
        {f"_{kind}": base_spans(text, kind) for kind in PATTERNS} | {"text_hash": F.xxhash64(text)})
    revealing = revealing_terms(spanned, least_texts, disclosure, least_bits).checkpoint()
    base = F.concat(*(f"_{kind}" for kind in PATTERNS))

    def known(word: Column) -> Column:
        same = F.filter("terms", lambda t: t["term"] == F.lower(word["value"]))
        return F.struct(word["start"].alias("start"), word["end"].alias("end"), F.get(same, F.lit(0))["disclosure"].alias("disclosure"))

    def is_apart(word: Column) -> Column:
        return word["disclosure"].isNotNull() & ~F.exists(base, lambda b: (b["start"] < word["end"]) & (word["start"] < b["end"]))

    terms = F.when(F.col("terms").isNotNull(), F.filter(F.transform(matches(text, _WORD), known), is_apart))
    return (spread_join(spanned, revealing, ["text_hash"], "left")
            .withColumn("_term", F.coalesce(terms, F.array().cast("array<struct<start:int,end:int,disclosure:double>>")))
            .select(*(F.col("doc")[c].alias(c) for c in kept), *new))


def sanitise(docs: DataFrame, remove_from: float = 0.99, **limits: float) -> DataFrame:
    """``docs`` with personal data replaced in ``text`` by its kind, as ``<EMAIL>``.
    Revealing words are generalised to ``<TERM>``, or removed from the disclosure
    ``remove_from`` on.  ``n_chars``, if there, is counted anew; texts without
    personal data stay as they are.  Columns that ``find_private_data`` would replace stay too."""
    found = find_private_data(docs.select(F.struct(*docs.columns).alias("all"), "text"), **limits)

    def marked(kind: str) -> Column:
        return F.transform(f"_{kind}", lambda s: F.struct(
            s["start"].alias("start"), s["end"].alias("end"), F.lit(f"<{kind.upper()}>").alias("mark")))

    terms = F.transform("_term", lambda s: F.struct(
        s["start"].alias("start"), s["end"].alias("end"),
        F.when(s["disclosure"] >= remove_from, "").otherwise("<TERM>").alias("mark")))

    def replace(at: Column, part: Column) -> Column:
        """The text from ``at`` to the end of these marks, in pieces."""
        upto = F.greatest(at, F.array_max(F.transform(part, lambda s: s["end"])))

        def pieces(here: Column) -> Column:
            def add(done: Column, s: Column) -> Column:
                gap = F.substring(here, done["at"] - at + 1, s["start"] - done["at"])
                out = F.when(s["start"] >= done["at"], F.concat(done["out"], F.array(gap, s["mark"]))).otherwise(done["out"])
                return F.struct(F.greatest(done["at"], s["end"]).alias("at"), out.alias("out"))

            return F.aggregate(part, F.struct(at.alias("at"), F.array().cast("array<string>").alias("out")), add)

        return _bound(F.substring("text", at + 1, upto - at), pieces)

    last = F.array_max(F.transform("_marks", lambda s: s["end"]))
    clean = F.concat(F.array_join(_in_slices(F.col("_marks"), "array<string>", replace)["out"], ""), F.substring("text", last + 1, F.length("text")))
    changed = (found.withColumn("_marks", F.sort_array(F.concat(*map(marked, PATTERNS), terms)))
               .withColumn("_clean", F.when(F.size("_marks") > 0, clean).otherwise(F.col("text"))))
    new = {"text": F.col("_clean"), "n_chars": F.when(F.size("_marks") > 0, F.length("_clean").cast("long"))
           .otherwise(F.col("all")["n_chars"]) if "n_chars" in docs.columns else None}
    return changed.select(*(new.get(c, F.col("all")[c]).alias(c) for c in docs.columns))


def document_private_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data and revealing words of every document, as spans."""
    found = find_private_data(read_table(spark, tables_dir, "documents").select("doc_id", "text"))

    def listed(kind: str) -> Column:
        return F.transform(f"_{kind}", lambda s: F.concat_ws(":", F.lit(kind), s["start"], s["end"]))

    base = F.concat(*[listed(kind) for kind in PATTERNS])
    return found.select("doc_id", *[F.size(f"_{kind}").cast("long").alias(f"n_{kind}") for kind in PATTERNS],
                        F.sha2(F.array_join(base, ","), 256).alias("base_sha256"),
                        F.array_join(F.concat(base, listed("term")), ",").alias("spans"))

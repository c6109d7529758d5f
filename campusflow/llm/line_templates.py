"""Line deduplication by log templates, as DataFrame operations alone.

A tree of fixed depth sorts lines into templates: first by their number of tokens, then by their leading tokens,
then by the rest. Tokens with digits (ids, dates, addresses) are variable fields and count as equal. A longer line
has two templates, each with one half of its tokens besides the leading ones, so that a further variable field, such
as a name, does not hide a recurring line.

Copies of a document share most of their lines, which says nothing against these lines. So a template recurs only if
it turns up in documents that are unlike each other: a long one in two of them, a short one, which may be a common
phrase, in more. Two documents are alike if their sketches, the smallest hashes of their five-word shingles, have most
hashes in common. Each group of alike documents counts once, however large it is.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from campusflow.llm.columns import unused
from campusflow.llm.graph import evened, saved

#: Leading tokens that lines of a template share, and tokens from which a line has two templates.
LEADING, LONG = 2, 12
#: A token with a digit, read once from its start to its end.
VARIABLE = r"(?<!\S)[^\s0-9]*+[0-9]\S*+"
#: Unlike documents from which a long template counts as recurring, and a short one.
LONG_IN, SHORT_IN = 2, 8
#: Words of a shingle, hashes of a sketch, and the share of them that alike documents have in common.
SHINGLE, SKETCH, ALIKE = 5, 64, 0.6


def tokens_of(line: Column) -> Column:
    """Tokens of a line, with variable fields made equal."""
    return F.split(F.when(line.rlike("[0-9]"), F.regexp_replace(F.trim(line), VARIABLE, "<*>")).otherwise(F.trim(line)), " ")


def template(size: Column, part: Column, *kind: Column) -> Column:
    """The hash of a line's size and some of its tokens. It is odd for a long template: one with LONG tokens that don't vary."""
    fixed = F.size(F.array_remove(part, "<*>"))
    return F.xxhash64(size, part, *kind).bitwiseAND(F.lit(-2)).bitwiseOR((fixed >= LONG).cast("long"))


def templates(tokens: Column) -> Column:
    """The hashed templates of a line's tokens; none for a blank line."""
    size, half = F.size(tokens), F.floor(F.size(tokens) / 2).cast("int")
    first = template(size, F.slice(tokens, 1, F.greatest(half, F.lit(LEADING))), F.lit(1))
    second = template(size, F.concat(F.slice(tokens, 1, LEADING), F.slice(tokens, half + 1, size)), F.lit(2))
    whole = template(size, tokens)
    return F.when(size >= LONG, F.array(whole, first, second)).when(tokens[0] != "", F.array(whole)).otherwise(F.array().cast("array<long>"))


def sketch(text: Column) -> Column:
    """The smallest different hashes of a text's shingles, in order; a shorter text is one shingle."""
    shingles = F.transform(F.array(F.split(text, r"\s+")), lambda words: F.transform(
        F.sequence(F.lit(1), F.greatest(F.size(words) - SHINGLE + 1, F.lit(1))), lambda i: F.hash(F.slice(words, i, SHINGLE))))
    return F.slice(F.sort_array(F.array_distinct(shingles[0])), 1, SKETCH)


def unlike(sketches: Column, enough: Column) -> Column:
    """Sketches of which no two are alike, and to one of which each other one is; no more than ``enough``."""
    def add(found: Column, new: Column) -> Column:
        known = F.exists(found, lambda old: F.size(F.array_intersect(old, new)) >= ALIKE * F.greatest(F.size(old), F.size(new)))
        return F.when((F.size(found) >= enough) | known, found).otherwise(F.concat(found, F.array(new)))

    return F.aggregate(F.sort_array(sketches), F.array().cast("array<array<int>>"), add)


def recurring_templates(parsed: DataFrame, docs: DataFrame) -> DataFrame:
    """The templates in ``parsed`` (doc_id, copy: the same for equal texts, template) that recur in unlike documents."""
    enough = F.when(F.col("template") % 2 == 0, SHORT_IN).otherwise(LONG_IN)
    shared = parsed.groupBy("template").agg(F.min("copy").alias("a"), F.max("copy").alias("b"), F.count("*").alias("n")).where((F.col("a") != F.col("b")) & (F.col("n") >= enough))
    places = parsed.select("doc_id", "template").join(evened(shared.select("template", "n")), "template")
    sketches = docs.where("text IS NOT NULL").select("doc_id", sketch(F.col("text")).alias("sketch"))
    # a template's documents are compared in parts first, so that neither a part nor what is left of all parts is large
    part = F.pmod(F.xxhash64("sketch"), F.ceil(F.sqrt("n") / 4)).alias("part")
    parts = places.join(sketches, "doc_id").groupBy("template", part).agg(F.collect_set("sketch").alias("sketches"))
    found = parts.select("template", unlike(F.col("sketches"), enough).alias("sketches")).groupBy("template").agg(F.flatten(F.collect_list("sketches")).alias("sketches"))
    return found.where(F.size(unlike(F.col("sketches"), enough)) >= enough).select("template")


def without_recurring_lines(docs: DataFrame) -> DataFrame:
    """``docs`` with the lines of recurring templates taken out of ``text``, and their number in ``n_dropped``.

    ``docs`` has doc_id (unique) and text; all other columns stay as they are. Lines end with a line feed. Blank
    lines stay, a text of recurring lines alone becomes empty, a null text stays null, and so does every row.
    """
    lines = docs.where("text IS NOT NULL").select("doc_id", F.xxhash64("text").alias("copy"), F.explode(F.array_distinct(F.split("text", "\n"))).alias("content"))
    parsed = lines.select("doc_id", "copy", F.xxhash64("content").alias("line"), tokens_of(F.col("content")).alias("tokens"))
    parsed = saved(parsed.select("doc_id", "copy", "line", F.explode(templates(F.col("tokens"))).alias("template")))
    lines_out, kept = unused(docs, "_dropped"), unused(docs, "_kept")
    dropped = parsed.join(evened(recurring_templates(parsed, docs)), "template", "left_semi").groupBy("doc_id").agg(F.collect_set("line").alias(lines_out))
    marked = docs.drop("n_dropped").join(dropped, "doc_id", "left")
    rest = F.filter(F.split("text", "\n"), lambda line: ~F.array_contains(lines_out, F.xxhash64(line)))
    marked = marked.withColumn(kept, F.when(F.col(lines_out).isNotNull(), rest))
    marked = marked.withColumn("n_dropped", F.coalesce(F.size(F.split("text", "\n")) - F.when(F.col(kept).isNotNull(), F.size(kept)), F.lit(0)))
    return marked.withColumn("text", F.coalesce(F.array_join(kept, "\n"), "text")).select(*docs.drop("n_dropped").columns, "n_dropped")

"""Document fingerprints: one-permutation MinHash with packed low-order bits.

Every five-word shingle is hashed once. The top bits of a hash pick one of 256
bins and the least hash of a bin is its minimum. An empty bin copies the
minimum of a filled one, found by a probe order that is the same for all
documents and looks random from bin to bin (optimal densification), so that
short texts compare as well as long ones. Four low bits of each minimum are
kept: sixteen bins to a long, 128 bytes a document. Two fingerprints agree in
a bin by chance once in sixteen, which the likeness corrects for.
"""

from __future__ import annotations

import random

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplake.llm import word_columns

SHINGLE = 5
BIN_BITS = 8
BINS = 1 << BIN_BITS
LOW_BITS = 4
#: Bins that an empty bin looks at before the filled bins are ranked for it.
PROBES = 12
_LOW = (1 << (63 - BIN_BITS)) - 1


def fingerprint(df: DataFrame, text: str, name: str) -> DataFrame:
    """Add ``name``, an array of 16 longs, for the text column; equal texts get equal fingerprints.

    A text of fewer than five words has one shingle, all its words; a null,
    empty or blank text has none and gets the fingerprint of the empty set.
    """
    own = [c for c in df.columns if c != name]
    held = F.struct(*[F.col(c) for c in own]).alias("held")
    hashed = df.select(held, word_columns.hashes(word_columns.words(text)).alias("hashed"))
    short = F.when(F.size("hashed") > 0, F.array(F.xxhash64("hashed"))).otherwise(F.array().cast("array<bigint>"))
    shingled = hashed.select("held", F.when(F.size("hashed") >= SHINGLE, word_columns.runs("hashed", SHINGLE)).otherwise(short).alias("shingles"))
    # A mark above all hashes of a bin stands for "empty", so every bin has an entry and bin b's least is the b-th kept.
    marks = F.transform(F.sequence(F.lit(0), F.lit(BINS - 1)), lambda b: F.shiftleft(b.cast("long"), 63 - BIN_BITS).bitwiseOR(F.lit(_LOW)))
    in_order = F.sort_array(F.concat(F.transform("shingles", lambda x: F.shiftrightunsigned(x, 1)), marks))
    ordered = shingled.select("held", in_order.alias("ordered"))
    bin_of = lambda x: F.shiftright(x, 63 - BIN_BITS)
    least = ordered.select("held", F.filter("ordered", lambda x, i: (i == 0) | (bin_of(x) != bin_of(F.get("ordered", i - 1)))).alias("least"))
    minima = least.select("held", F.transform("least", lambda x: F.when(x.bitwiseAND(F.lit(_LOW)) != _LOW, x)).alias("minima"), F.filter("least", lambda x: x.bitwiseAND(F.lit(_LOW)) != _LOW).alias("filled"))
    draw = random.Random(7)
    steps = [(draw.randrange(1, BINS, 2), draw.randrange(BINS)) for _ in range(PROBES)]
    probes = lambda b: [F.get("minima", (b * a + c).bitwiseAND(F.lit(BINS - 1))) for a, c in steps]
    ranked = lambda b: F.array_min(F.transform("filled", lambda x: F.struct(F.xxhash64(b, bin_of(x)), x.alias("least"))))["least"]
    # A copied minimum is hashed with its bin: else all bins of a one-shingle text would agree by chance at once.
    copied = lambda b: F.xxhash64(F.coalesce(*probes(b), ranked(b)), b)
    value = lambda x, b: F.when(x.isNotNull(), x).when(F.size("filled") > 0, copied(b)).otherwise(F.lit(0))
    dense = F.transform("minima", lambda x, b: value(x, b).bitwiseAND(F.lit((1 << LOW_BITS) - 1)))
    per_long = 64 // LOW_BITS
    # One expression a long: Catalyst moves a column that is read once to where it is read, here into a loop.
    parts = [F.slice("dense", start, per_long) for start in range(1, BINS + 1, per_long)]
    packed = F.array(*[F.aggregate(part, F.lit(0).cast("long"), lambda bits, x: F.shiftleft(bits, LOW_BITS).bitwiseOR(x)) for part in parts])
    return minima.select("held", dense.alias("dense")).select("held", packed.alias("packed")).select(*[F.col("held")[c].alias(c) for c in own], F.col("packed").alias(name))


def as_text(column: str) -> Column:
    """The fingerprint in hexadecimal, one digit a bin."""
    return F.array_join(F.transform(column, lambda x: F.lpad(F.hex(x), 64 // LOW_BITS, "0")), "")


def likeness(a: Column, b: Column, bins: int = BINS) -> Column:
    """Estimated Jaccard similarity, 0 to 1, of two arrays of packed four-bit minima."""
    fold = int("1" * (64 // LOW_BITS), 16)

    def differing(x: Column) -> Column:
        half = x.bitwiseOR(F.shiftrightunsigned(x, 1))
        return F.bit_count(half.bitwiseOR(F.shiftrightunsigned(half, 2)).bitwiseAND(F.lit(fold)))

    unlike = F.aggregate(F.zip_with(a, b, lambda x, y: differing(x.bitwiseXOR(y))), F.lit(0), lambda n, x: n + x)
    chance = 1 / (1 << LOW_BITS)
    return F.greatest(F.lit(0.0), ((1 - unlike / bins) - chance) / (1 - chance))


def with_next(df: DataFrame, columns: list[str], key: str = "doc_id", ranges: int | None = None) -> DataFrame:
    """Add ``next``: the struct of ``columns`` of the row that follows in order of the integer ``key``.

    The first row follows the last. The keys are cut into ranges at estimated
    quantiles, a few for each shuffle partition, and each range also gets the
    head of the range after it, so all rows move once. Null keys come first;
    rows with equal keys are in order of their columns' hash.
    """
    ranges = ranges or 4 * int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    sought = [i / ranges for i in range(1, ranges)] or [0.5]
    cuts, last = df.agg(F.percentile_approx(key, sought, 20 * ranges), F.max(key)).first()
    edges = sorted(set(cuts or []))
    filled = len(edges) + int(not edges or last > edges[-1])
    held = F.split(F.lit(",".join(map(str, edges))), ",").cast("array<bigint>") if edges else F.array().cast("array<bigint>")
    place = F.coalesce(F.col(key), F.lit(-(1 << 63)))
    number = F.size(F.filter(held, lambda edge: edge < F.col("place_")))

    rows = df.withColumn("place_", place).withColumn("range_", number)
    heads = df.select(place.alias("place_")).withColumn("range_", number).groupBy("range_").agg(F.min("place_").alias("head_"))
    ahead = rows.join(F.broadcast(heads.select("head_")), F.col("place_") == F.col("head_"), "left_semi")
    ahead = ahead.withColumn("range_", F.pmod(F.col("range_") - 1, F.lit(filled)))
    both = rows.withColumn("ahead_", F.lit(False)).unionByName(ahead.withColumn("ahead_", F.lit(True)))
    order = Window.partitionBy("range_").orderBy("ahead_", "place_", F.xxhash64(*columns))
    return both.withColumn("next", F.lead(F.struct(*columns)).over(order)).where(~F.col("ahead_")).drop("place_", "range_", "ahead_")


def compare_edited(docs: DataFrame, text: str = "text", key: str = "doc_id") -> DataFrame:
    """Fingerprints of every text and of an edited form, with their likeness.

    The edited form ends in the beginning of the next document: the last half of
    the characters, rounded down, gives way to as many of the next text, or all
    of it if it is shorter. Returns doc_id, n_chars, edited, fingerprint,
    edited_fingerprint (arrays), near_edited, near_next. Null texts count as
    empty; two empty sets are alike.
    """
    rows = docs.select(docs[key].alias("doc_id"), F.coalesce(docs[text], F.lit("")).alias("text"))
    linked = with_next(fingerprint(rows, "text", "fingerprint"), ["text", "fingerprint"])
    half = F.floor(F.char_length("text") / 2).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), F.char_length("text") - half), F.substring(F.col("next.text"), F.lit(1), half))
    edited = linked.select("doc_id", F.char_length("text").cast("long").alias("n_chars"), edited.alias("edited"), "fingerprint", F.col("next.fingerprint").alias("next_fingerprint"))
    both = fingerprint(edited, "edited", "edited_fingerprint")
    return word_columns.settled(both.select(
        "doc_id", "n_chars", "edited", "fingerprint", "edited_fingerprint",
        likeness(F.col("fingerprint"), F.col("edited_fingerprint")).alias("near_edited"),
        likeness(F.col("fingerprint"), F.col("next_fingerprint")).alias("near_next"),
    ))

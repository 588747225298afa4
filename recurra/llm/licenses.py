r"""Find the licenses that texts name, by ordered signature rules.

Rules run on a text's words alone: A-Z in lower case, words being [^\x00-\x2F\x3A-\x60\x7B-\x7F]+.
Each license has patterns for its identifier and its name, and a keyword that every form of the
name holds; the patterns are tried in four forms, from an SPDX line down to a bare mention. A
rule's pattern runs only on texts that hold its keyword, which for an SPDX line is the first word
of the identifier. Rules run in order of priority, and each takes the interval it matched out of the
text: a detection inside one of higher priority, such as "GNU GPL" inside "GNU GPL version 3", is
not reported again.

Three phrases are always reported, at all their places: "under the mit license", "apache license
version 2" and "cc by nc". Everything is built from SQL functions, without Python on the executors.

Null and empty texts have no words and no labels.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from recurra.llm.tables import read_table

BASE = (("under the mit license", "mit"), ("apache license version 2", "apache-2"), ("cc by nc", "cc-by-nc"))

# Label, keyword of the names, SPDX identifier as words, and the names in use as a pattern over words.
# More specific licenses stand before more general ones.
LICENSES = (
    ("agpl-3", "affero", "agpl 3 0(?: only| or later)?", "(?:gnu )?affero general public license(?: version 3| v3)?"),
    ("lgpl-2.1", "lesser", "lgpl 2 1(?: only| or later)?", "(?:gnu )?lesser general public license (?:version |v)2 1"),
    ("lgpl-3", "lesser", "lgpl 3 0(?: only| or later)?", "(?:gnu )?lesser general public license (?:version |v)3"),
    ("lgpl", "general public", "lgpl", "(?:gnu )?(?:lesser|library) general public license"),
    ("gpl-2", "gpl", "gpl 2 0(?: only| or later)?", "(?:gnu )?gpl ?(?:version |v)?2"),
    ("gpl-3", "gpl", "gpl 3 0(?: only| or later)?", "(?:gnu )?gpl ?(?:version |v)?3"),
    ("gpl-2", "general public", "gpl 2 0(?: only| or later)?", "(?:gnu )?general public license (?:version |v)2"),
    ("gpl-3", "general public", "gpl 3 0(?: only| or later)?", "(?:gnu )?general public license (?:version |v)3"),
    ("gpl", "general public", "gpl", "(?:gnu )?general public license"),
    ("gfdl", "free documentation", "gfdl 1 [123](?: only| or later)?", "(?:gnu )?free documentation license"),
    ("apache-2", "apache", "apache 2 0", "apache (?:software )?license (?:version |v)?2(?: 0)?"),
    ("apache-1.1", "apache", "apache 1 1", "apache (?:software )?license (?:version |v)?1 1"),
    ("apache", "apache", "apache", "apache (?:software )?license"),
    ("mit-0", "mit", "mit 0", "mit no attribution(?: license)?"),
    ("mit", " license", "mit", "(?:mit|expat|x11) license"),
    ("bsd-4-clause", "bsd", "bsd 4 clause", "(?:4 clause bsd|original bsd|bsd 4 clause)(?: license)?"),
    ("bsd-3-clause", "bsd", "bsd 3 clause", "(?:3 clause bsd|new bsd|modified bsd|revised bsd|bsd 3 clause)(?: license)?"),
    ("bsd-2-clause", "bsd", "bsd 2 clause", "(?:2 clause bsd|simplified bsd|freebsd|bsd 2 clause)(?: license)?"),
    ("0bsd", "bsd", "0bsd", "(?:zero clause bsd|0bsd)(?: license)?"),
    ("bsd", "bsd", "bsd", "bsd (?:style )?license"),
    ("cc-by-nc-nd", "nc nd", "cc by nc nd [1-4] [05]", "cc by nc nd"),
    ("cc-by-nc-sa", "nc sa", "cc by nc sa [1-4] [05]", "cc by nc sa"),
    ("cc-by-nc", "by nc", "cc by nc [1-4] [05]", "cc by nc"),
    ("cc-by-nd", "by nd", "cc by nd [1-4] [05]", "cc by nd"),
    ("cc-by-sa", "by sa", "cc by sa [1-4] [05]", "cc by sa"),
    ("cc-by", "cc by", "cc by [1-4] [05]", "cc by"),
    ("cc-by-nc-nd", "commercial", "cc by nc nd", "creative commons attribution non ?commercial no ?deriv(?:ative)?s"),
    ("cc-by-nc-sa", "commercial", "cc by nc sa", "creative commons attribution non ?commercial share ?alike"),
    ("cc-by-nc", "commercial", "cc by nc", "creative commons attribution non ?commercial"),
    ("cc-by-nd", "creative commons", "cc by nd", "creative commons attribution no ?deriv(?:ative)?s"),
    ("cc-by-sa", "creative commons", "cc by sa", "creative commons attribution share ?alike"),
    ("cc-by", "creative commons", "cc by", "creative commons attribution"),
    ("cc0", "cc0", "cc0 1 0", "cc0(?: 1 0)?(?: universal)?"),
    ("cc0", "creative commons", "cc0", "creative commons (?:zero|public domain dedication)"),
    ("mpl-2", "mozilla", "mpl 2 0", "mozilla public license (?:version |v)?2(?: 0)?"),
    ("mpl-1.1", "mozilla", "mpl 1 1", "mozilla public license (?:version |v)?1 1"),
    ("mpl", "mozilla", "mpl", "mozilla public license"),
    ("epl-2", "eclipse", "epl 2 0", "eclipse public license (?:version |v)?2(?: 0)?"),
    ("epl-1", "eclipse", "epl 1 0", "eclipse public license(?: (?:version |v)?1(?: 0)?)?"),
    ("eupl-1.2", "european union", "eupl 1 2", "european union public licen[cs]e(?: (?:version |v)?1 2)?"),
    ("cddl", "common development", "cddl 1 [01]", "common development and distribution license"),
    ("cpl", "common public", "cpl 1 0", "common public license"),
    ("isc", "isc", "isc", "isc license"),
    ("zlib", "zlib", "zlib", "zlib (?:libpng )?license"),
    ("boost-1", "boost", "bsl 1 0", "boost software license(?: (?:version |v)?1(?: 0)?)?"),
    ("artistic-2", "artistic", "artistic 2 0", "artistic license (?:version |v)?2(?: 0)?"),
    ("artistic", "artistic", "artistic 1 0", "artistic license"),
    ("unlicense", "unlicense", "unlicense", "(?:the )?unlicense"),
    ("wtfpl", "wtfpl", "wtfpl", "wtfpl"),
    ("ofl-1.1", "open font", "ofl 1 1", "(?:sil )?open font license"),
    ("postgresql", "postgresql", "postgresql", "postgresql licen[cs]e"),
    ("python", "python software", "psf 2 0", "python software foundation license"),
    ("odbl", "database license", "odbl 1 0", "open (?:data commons )?(?:open )?database license"),
    ("odc-by", "open data commons", "odc by 1 0", "open data commons attribution license"),
    ("ms-pl", "microsoft public", "ms pl", "microsoft public license"),
    ("ms-rl", "microsoft reciprocal", "ms rl", "microsoft reciprocal license"),
    ("afl-3", "academic free", "afl 3 0", "academic free license"),
    ("osl-3", "open software", "osl 3 0", "open software license"),
    ("busl-1.1", "business source", "busl 1 1", "business source license"),
    ("sspl-1", "server side", "sspl 1 0", "server side public license"),
    ("public-domain", "public domain", "public domain", "(?:in|into|to) the public domain"),
)
# Confidence of a detection, and its form around a license's identifier or name.
FORMS = (
    (1.0, "spdx license identifier {spdx}"),
    (0.95, "(?:licensed|released|distributed|published|provided|available) under (?:the )?(?:terms of (?:the )?)?{name}"),
    (0.8, "(?:under|by|see) the {name}"),
    (0.6, "{name}"),
)
# A text without any of these has no match; this looks at the text as it is, in any case.
_GATE = (r"(?i)licen[cs]e|spdx|gpl|cc0|cc[^a-z0-9]+by|creative[^a-z0-9]+commons|wtfpl|public[^a-z0-9]+domain|mit[^a-z0-9]+no|bsd|apache")
_WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
_BETWEEN = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def signature_rules() -> list[tuple[str, str, str, float]]:
    """All rules in order of priority: (keyword, pattern over words, label, confidence)."""
    return [(f"identifier {spdx.split()[0]}" if "{spdx}" in form else keyword, f" {form.format(spdx=f'(?:{spdx})', name=f'(?:{name})')}(?= )", label, confidence)
            for confidence, form in FORMS for label, keyword, spdx, name in LICENSES]


def _detections(words: Column) -> Column:
    """struct(labels, score) of a text's words, which stand between single spaces."""
    rules = F.array(*(F.struct(F.lit(k).alias("keyword"), F.lit(p).alias("pattern"), F.lit(label).alias("label"), F.lit(c).alias("score"))
                      for k, p, label, c in signature_rules()))
    none = F.struct(words.alias("rest"), F.array().cast("array<string>").alias("labels"), F.lit(0.0).alias("score"))

    def apply(found: Column, rule: Column) -> Column:
        more = F.struct(F.regexp_replace(found["rest"], rule["pattern"], " #").alias("rest"),
                        F.array_union(found["labels"], F.array(rule["label"])).alias("labels"), F.greatest(found["score"], rule["score"]).alias("score"))
        return F.when(F.rlike(found["rest"], rule["pattern"]), more).otherwise(found)

    return F.aggregate(F.filter(rules, lambda rule: F.contains(words, rule["keyword"])), none, apply)


def _count(text: Column) -> Column:
    return F.regexp_count(text, F.lit("[^ ]+")).cast("long")


def scan_licenses(docs: DataFrame) -> DataFrame:
    """docs(doc_id, text) to one row for each document: doc_id, n_words, n_base (places of the three
    phrases), first_word and last_word (the smallest and largest word index at which one starts,
    from 0; else null), base_labels, labels (distinct, sorted, comma-joined) and score (confidence
    of the surest detection, else 0). Other columns of docs are not read."""
    text = F.coalesce("text", F.lit(""))
    words = F.concat(F.lit(" "), F.trim(F.regexp_replace(F.translate(text, _UPPER, _LOWER), _BETWEEN, " ")), F.lit(" "))
    rows = docs.select("doc_id", F.regexp_count(text, F.lit(_WORD)).cast("long").alias("n_words"), F.when(text.rlike(_GATE), words).alias("words"))
    parts = {label: F.split("words", f" {phrase}(?= )") for phrase, label in BASE}
    rows = rows.select("*", *(F.when(F.col("words").isNotNull(), p).alias(label) for label, p in parts.items()),
                       F.when(F.col("words").isNotNull(), _detections(F.col("words"))).alias("found"))
    places = {label: F.coalesce(F.size(F.col(f"`{label}`")) - 1, F.lit(0)) for _, label in BASE}
    present = {label: F.col("words").isNotNull() & (places[label] > 0) for _, label in BASE}
    first = [F.when(present[label], _count(F.col(f"`{label}`")[0])) for _, label in BASE]
    last = [F.when(present[label], F.col("n_words") - _count(F.element_at(f"`{label}`", -1)) - len(phrase.split())) for phrase, label in BASE]
    base = F.array_compact(F.array(*(F.when(present[label], F.lit(label)) for _, label in BASE)))
    count = sum((F.when(present[label], places[label]).otherwise(0) for _, label in BASE), F.lit(0)).cast("long")
    labels = F.array_union(base, F.coalesce("found.labels", F.array().cast("array<string>")))
    return rows.select("doc_id", "n_words", count.alias("n_base"), F.least(*first).alias("first_word"), F.greatest(*last).alias("last_word"),
                       F.array_join(F.array_sort(base), ",").alias("base_labels"), F.array_join(F.array_sort(labels), ",").alias("labels"),
                       F.coalesce("found.score", F.lit(0.0)).alias("score"))


def license_scan_job(spark: SparkSession, folder: str) -> DataFrame:
    """License labels of every document of a folder."""
    return scan_licenses(read_table(spark, folder, "documents"))

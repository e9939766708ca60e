"""Replacing personal data and credentials with keyed surrogates of the same kind.

Detected: email addresses, phone numbers, IP addresses of both versions, card and
US social security numbers, credentials (by the keyword before them or by a known
form), and names that follow a title, also where the same text repeats them
without one. Names that no title introduces anywhere in a text are not found.
After a keyword, words and calls of program code are no credentials. A surrogate is derived from the
entity and a secret key, so the same entity gets the same surrogate in every
document and run, and nobody without the key can tell which. It keeps type and
format: punctuation and letter case stay, digits become digits, card numbers
pass their checksum, addresses keep their top-level domain, given names keep
their gender and names their script.

Surrogates of different entities must differ, and none may be another entity of
the corpus: entities whose surrogate is taken get another one until none clash.

Only entities are shuffled and compared; each text moves once, to meet its
surrogates. Equal texts share them.

Defined cases: a null text stays null; texts without entities stay as they are;
an entity written in several formats or cases is one entity; an empty table
gives an empty result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlake.llm.text import with_text
from orderlake.session import stored

FEMALE_TITLES = "Mrs|Ms|Miss|Frau|Madame|Mme|Señora|Sra|Госпожа"
MALE_TITLES = "Mr|Herr|Monsieur|Señor|Sr|Господин"
NEUTRAL_TITLES = "Dr|Dra|Doctor|Doktor|Docteur|Prof|Professor|Professeur|Mx|Доктор|Профессор"
TITLES = f"{FEMALE_TITLES}|{MALE_TITLES}|{NEUTRAL_TITLES}"
NAME = rf"(?!(?:{TITLES})\b)\p{{Lu}}(?:\p{{L}}|['’-](?=\p{{Lu}})){{1,40}}"
GIVEN_NAME = r"\p{Lu}[\p{L}'’-]{1,40}"  # a form of bounded length, as needed before a name
TITLE = rf"\b(?:{TITLES})\.? "
# What precedes a secret: a keyword in any case, with or without a prefix or suffix, and a sign. Java bounds its length.
GIVEN = (r"(?i:password|passwd|passphrase|pwd|token|secret|(?:api|access|private)[_-]?key)(?:[_-][\w-]{1,30})?"
         r"[\"']? {0,2}[=:] {0,2}[\"']?")
# How keys of well-known services start.
KEY_MARKS = "gh[pousr]_|github_pat_|[prs]k_(?:live|test)_|sk-|glpat-|xox[abeprs]-|AIza"
OCTET = r"(?:25[0-5]|2[0-4]\d|1?\d?\d)"
GROUP = r"[\da-fA-F]{1,4}"
PATTERNS = {
    # A secret goes up to its closing quote, or else up to white space but for punctuation at its end. Without quotes
    # it has a digit, or follows its equals sign at once, and is no call.
    "credential": r"\bAKIA[0-9A-Z]{16}\b"
                  rf"|(?:{KEY_MARKS})(?=[\w-]*\d)[\w-]{{16,}}"
                  r"|(?<=\b[Bb]earer )(?=\S*\d)[\w.~+/-]{16,}=*"
                  rf"|(?<=[=:] {{0,2}}[\"']?)(?=[^\s\"'])(?<={GIVEN})(?:"
                  r"(?<=\")(?=(?:[^\p{L}\d\"\n]{0,9}[\p{L}\d]){6})[^\"\n]+(?=\")"
                  r"|(?<=')(?=(?:[^\p{L}\d'\n]{0,9}[\p{L}\d]){6})[^'\n]+(?=')"
                  r"|(?=(?:[^\p{L}\d\s]{0,9}[\p{L}\d]){6})(?:(?<=\w=)|(?=\S*\d))(?![\p{L}_][\w.]*\()"
                  r"\S+[^\s\"'.,;:!?)\]}>])",
    "email": r"[\w.+-]{1,254}+@[\w-]{1,63}(?:\.[\w-]{1,63})+",
    "ip": rf"(?<!\b(?i:version|release|build) )\b{OCTET}(?:\.{OCTET}){{3}}\b",
    "ipv6": rf"(?<![\w:])(?=[\da-fA-F:]*\d)(?:(?:{GROUP}:){{7}}{GROUP}|(?:{GROUP}:){{1,6}}(?::{GROUP}){{1,6}})(?![\w:])",
    "social security": r"(?<!-)\b(?!000|666|9)\d{3}-(?!00)\d\d-(?!0000)\d{4}\b(?!-)",
    "card": r"\b\d{4}(?:[ -]?\d{4}){2}[ -]?\d{1,7}\b",
    # North American numbers, with and without separators; any grouping after a plus sign or a leading zero. No dates.
    "phone": r"(?:(?:\+\d{1,3}[ .-]?)?(?:\(\d{3}\) ?|\b\d{3}[ .-])\d{3}[ .-]\d{4}\b|\b[2-9]\d\d[2-9]\d{6}\b"
             r"|\+\d(?:[ ./()-]{0,3}\d){6,14}(?!\d)|\(0\d{1,5}\)(?:[ ./-]{0,3}\d){5,10}(?!\d)"
             r"|\b(?<![.,])0(?!\d[./-]\d\d?[./-]\d\d(?:\d\d)?(?![./-]?\d))\d(?:[ ./()-]{0,3}\d){6,14}(?!\d))",
    "name": rf"(?<= )(?=\p{{Lu}})(?<={TITLE}(?:{GIVEN_NAME} (?:{GIVEN_NAME} )?)?){NAME}",
}
# No entity starts inside a word, except a phone number at its plus sign or parenthesis. Cheap tests come first.
ANY = rf"(?<!\w)(?:{'|'.join(PATTERNS.values())})|(?=[+(]){PATTERNS['phone']}"
# Names found in a text, wherever it repeats them.
REPEATED = r"|(?<![\p{L}\d'’-])(?:%s)(?![\p{L}\d]|['’-]\p{Lu})"
NEAR = 100  # characters before an entity that tell its type
# What of an entity stays: a phone number's country code, a card's first digit, an access key's mark, a top-level domain.
COUNTRY = r"\+(?:[17]|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|\d{3})"
KEPT_HEADS = {"phone": rf"^(?:{COUNTRY}|\(?0+)", "card": r"^\d",
              "credential": rf"^(?:AKIA(?=[0-9A-Z]{{16}}$)|(?:{KEY_MARKS})(?=[\w-]{{8,}}$))"}
KEPT_TAIL = r"\.\p{L}+$"
SYLLABLES = {"latin": "ba de fi go lu ma ne ri so tu va we jo ka li mo".split(),
             "cyrillic": "ба де фи го лу ма не ри со ту ва зе жо ка ли мо".split(),
             "greek": "βα δε φι γο λυ μα νε ρι σο τυ πα ζε θο κα λι μο".split()}
ENDINGS = {"latin": ("na", "n", "r"), "cyrillic": ("на", "н", "р"), "greek": ("να", "ν", "ρ")}  # female, male, surname


def _kind(entity: Column, before: Column, after: Column) -> Column:
    """The entity's type; names are told apart by the text around them."""
    named = F.when(before.rlike(rf"(?:{FEMALE_TITLES})\.? $") & (after == " "), "female name").when(
        before.rlike(rf"(?:{MALE_TITLES})\.? $") & (after == " "), "male name").otherwise("surname")
    secret = before.rlike(f"{GIVEN}$") & (~entity.contains(" ") | before.rlike("[\"']$"))
    kind = F.when(secret, "credential").when(entity.rlike(f"^(?:{PATTERNS['email']})$"), "email")
    for name in ("ip", "ipv6", "social security", "card", "phone"):
        kind = kind.when(entity.rlike(f"^(?:{PATTERNS[name]})$"), name)
    return kind.when(before.rlike(TITLE + f"(?:{NAME} )?$") | ((before == " ") & entity.rlike(f"^{NAME}$")),
                     named).otherwise("credential")


def _mentions(rows: DataFrame, text: Column) -> DataFrame:
    """One row per entity of a text: ``h1``, ``h2``, ``repeated``, ``position``, ``entity`` and ``kind``.

    ``repeated`` continues the pattern ``ANY`` by the names that the text introduces.
    """
    # Steps of their own: most texts have no entity and are searched once; inside the transform below, each
    # entity would search the whole text again.
    parts = (rows.select("h1", "h2", text.alias("text"), F.regexp_extract_all(text, F.lit(ANY), F.lit(0)).alias("entities"))
             .where(F.size("entities") > 0).select("*", F.split("text", ANY).alias("around"), F.array_distinct(
                 F.filter("entities", lambda entity: entity.rlike(f"^{NAME}$"))).alias("names")))
    start, end = REPEATED.split("%s")
    parts = parts.withColumn("repeated", F.when(F.size("names") > 0, F.concat(
        F.lit(start), F.array_join("names", "|"), F.lit(end))).otherwise(""))
    pattern, named = F.concat(F.lit(ANY), F.col("repeated")), F.col("repeated") != ""
    parts = parts.select("*", F.when(named, F.regexp_extract_all("text", pattern, F.lit(0))).otherwise(F.col("entities"))
                         .alias("all"), F.when(named, F.split("text", pattern)).otherwise(F.col("around")).alias("between"))

    def mention(entity: Column, i: Column) -> Column:
        """The entity and the text around it; for a name, around the place that introduces it."""
        first = F.when(F.array_contains("names", entity), F.array_position("entities", entity).cast("int"))
        before = F.coalesce(F.get("around", first - 1), F.get("between", i))
        after = F.coalesce(F.get("around", first), F.get("between", i + 1))
        return F.struct(i.alias("position"), entity.alias("entity"), F.substring(before, -NEAR, NEAR).alias("before"),
                        F.substring(after, 1, 2).alias("after"))

    return parts.select("h1", "h2", "repeated", F.explode(F.transform("all", mention)).alias("m")).select(
        "h1", "h2", "repeated", "m.position", "m.entity", _kind(F.col("m.entity"), F.col("m.before"), F.col("m.after")).alias("kind"))


def _byte(digest: Column, i: Column | int) -> Column:
    """Number ``i`` (from 0, repeating after 64) of a hexadecimal SHA-512 digest's bytes."""
    return F.conv(F.substring(digest, (F.lit(i) % 64 * 2 + 1).cast("int"), F.lit(2)), 16, 10).cast("int")


def _pick(choices: str | list[str], number: Column) -> Column:
    return F.get(F.array(*[F.lit(c) for c in choices]), number % len(choices))


def _luhn_digit(digits: Column) -> Column:
    """The check digit that makes ``digits`` followed by it a valid card number."""
    doubled = F.transform(F.split(F.reverse(digits), ""), lambda d, i: F.when(
        i % 2 == 0, d.cast("int") * 2 - F.when(d.cast("int") > 4, 9).otherwise(0)).otherwise(d.cast("int")))
    return ((10 - F.aggregate(doubled, F.lit(0), lambda total, d: total + d) % 10) % 10).cast("string")


def _alias(kind: Column, plain: Column, attempt: Column, key: str) -> Column:
    """The surrogate of an entity's letters and digits, of the same length except for names.

    Credentials come as they are written, since case and punctuation tell them apart; others in lower case.
    """
    message = F.concat_ws("|", F.lit(key), kind, plain, attempt.cast("string"))
    digest = F.sha2(F.concat(F.lit(key), F.sha2(message, 512)), 512)
    hexadecimal = (kind == "ipv6") | plain.rlike(r"^(?:[\da-f-]{16,}|[\dA-F-]{16,})$")
    letter = lambda i: F.when(hexadecimal, _pick("abcdef", _byte(digest, i))).otherwise(
        _pick("abcdefghijklmnopqrstuvwxyz", _byte(digest, i)))
    mixed = F.array_join(F.transform(F.split(plain, ""), lambda c, i: F.when(
        c.rlike("[0-9]"), _pick("0123456789", _byte(digest, i))).when(
        c.rlike(r"\p{Lu}"), F.upper(letter(i))).when(c.rlike(r"\p{L}"), letter(i)).otherwise(c)), "")
    number = F.substring(mixed, F.lit(1), F.length(mixed) - 1)
    octets = F.array_join(F.transform(F.split(plain, r"\."), lambda _, i: (_byte(digest, i) % 254 + 1).cast("string")),
                          ".")
    counted = F.sequence(F.lit(0), attempt + 2)

    def name(script: str) -> Column:
        female, male, surname = ENDINGS[script]
        stem = F.array_join(F.transform(counted, lambda i: _pick(SYLLABLES[script], _byte(digest, i))), "")
        return F.concat(stem, F.when(kind == "female name", female).when(kind == "male name", male).otherwise(surname))

    return (F.when(kind == "ip", octets).when(kind == "card", F.concat(number, _luhn_digit(number)))
            .when(kind.endswith("name"), F.when(plain.rlike(r"\p{IsCyrillic}"), name("cyrillic"))
                  .when(plain.rlike(r"\p{IsGreek}"), name("greek")).otherwise(name("latin"))).otherwise(mixed))


def _written_like(entity: Column, alias: Column) -> Column:
    """``alias`` with the punctuation and the capitals of ``entity``."""
    start = F.struct(F.lit("").alias("out"), F.lit(1).alias("at"))

    def step(done: Column, char: Column) -> Column:
        new = F.substring(alias, done["at"], F.lit(1))
        return F.when(char.rlike(r"[\p{L}\d]"), F.struct(
            F.concat(done["out"], F.when(char.rlike(r"\p{Lu}"), F.upper(new)).otherwise(new)).alias("out"),
            (done["at"] + 1).alias("at"))).otherwise(
            F.struct(F.concat(done["out"], char).alias("out"), done["at"].alias("at")))

    return F.aggregate(F.split(entity, ""), start, step)["out"]


def _distinct_aliases(entities: DataFrame, key: str) -> DataFrame:
    """(kind, plain, alias) with no alias used twice or equal to another entity."""
    alias = _alias(F.col("kind"), F.col("plain"), F.col("attempt"), key)
    named = stored(entities.withColumn("attempt", F.lit(0)).withColumn("alias", alias), "surrogates")
    while True:
        firsts = named.groupBy("kind", "alias").agg(F.min("plain").alias("first"))
        taken = named.join(firsts, ["kind", "alias"]).where(F.col("plain") != F.col("first")).select("kind", "plain")
        real = named.join(named.select("kind", F.col("plain").alias("alias")), ["kind", "alias"], "left_semi")
        clashes = stored(taken.union(real.select("kind", "plain")).distinct().withColumn("again", F.lit(1)), "surrogates")
        if clashes.isEmpty():
            return named.select("kind", "plain", "alias")
        named = stored(named.join(clashes, ["kind", "plain"], "left")
                       .select("kind", "plain", (F.col("attempt") + F.coalesce("again", F.lit(0))).alias("attempt"))
                       .withColumn("alias", alias), "surrogates")


def replace_entities(docs: DataFrame, key: str, text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: ``doc`` (the input row as a struct), ``safe`` (its new text), ``n_replaced``."""
    rows = docs.select(F.struct("*").alias("doc"), F.xxhash64(text_col).alias("h1"), F.hash(text_col).alias("h2"))
    text = F.col("doc").getField(text_col)
    mentions = _mentions(rows, text)
    head = F.coalesce(*[F.when(F.col("kind") == kind, F.regexp_extract("entity", pattern, 0))
                        for kind, pattern in KEPT_HEADS.items()], F.lit(""))
    tail = F.when(F.col("kind") == "email", F.regexp_extract("entity", KEPT_TAIL, 0)).otherwise("")
    mentions = mentions.select("*", head.alias("head"), tail.alias("tail")).withColumn(
        "body", F.substring("entity", F.length("head") + 1, F.length("entity") - F.length("head") - F.length("tail")))
    # Only an IP address needs its dots or colons to be the same entity in any format.
    address = F.col("kind").isin("ip", "ipv6")
    plain = F.when(address, F.lower("entity")).when(F.col("kind") == "credential", F.col("body")).otherwise(
        F.lower(F.regexp_replace("body", r"[^\p{L}\d]", "")))
    mentions = stored(mentions.withColumn("plain", plain), "entities")
    aliases = _distinct_aliases(mentions.select("kind", "plain").distinct(), key)
    surrogate = F.when(address, F.col("alias")).when(
        F.col("kind") == "credential", F.concat("head", "alias")).when(
        F.col("kind").endswith("name"), F.when(F.col("body") == F.upper("body"), F.upper("alias"))
        .otherwise(F.initcap("alias"))).otherwise(F.concat("head", _written_like(F.col("body"), F.col("alias")), "tail"))
    # Stored, so that the join below deals both sides anew and can split a text that very many rows hold.
    found = stored(mentions.join(aliases, ["kind", "plain"]).groupBy("h1", "h2").agg(
        F.first("repeated").alias("repeated"),
        F.array_sort(F.collect_set(F.struct("position", surrogate.alias("surrogate")))).alias("surrogates")), "surrogates")
    pieces = F.split(text, F.concat(F.lit(ANY), F.col("repeated")))
    joined = F.array_join(F.zip_with(pieces, "surrogates", lambda piece, s: F.concat(
        piece, F.coalesce(s["surrogate"], F.lit("")))), "")
    return rows.join(found.hint("merge"), ["h1", "h2"], "left").select(
        "doc", F.when(F.col("surrogates").isNull(), text).otherwise(joined).alias("safe"),
        F.coalesce(F.size("surrogates"), F.lit(0)).cast("bigint").alias("n_replaced"))


def without_personal_data(docs: DataFrame, key: str, text_col: str = "text") -> DataFrame:
    """``docs`` with the same columns and rows, entities replaced in the texts."""
    return with_text(replace_entities(docs, key, text_col), docs.columns, text_col, F.col("safe"))

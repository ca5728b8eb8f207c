"""Replace personal data with keyed surrogates of the same kind.

E-mail addresses, telephone and card numbers, IPv4 addresses and titled names are
found by pattern.  Each distinct entity gets one surrogate, drawn from a keyed
hash, so every mention in the corpus changes alike (coreference) and texts can't
be matched without the key.  Surnames and first names are entities of their own:
"Mrs Anna Smith", "Mrs. Anna Smith" and "Mrs Smith" keep one surname.  Numbers keep
their length and punctuation, names their title, its gender and their script, addresses a
reserved domain.

Surrogates are checked against each other and against real entities; what clashes
is drawn again, from a wider range each time.  Numbers that still clash after
``DRAWS`` draws, because most numbers of their length are real, change places with each other.

Null texts stay null, texts without entities stay as they are.  Repeated rows change
alike, extra columns stay.  Only built-in functions are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from conciliar.llm.storage import stored
from conciliar.session import cut_lineage

EMAIL = r"[A-Za-z0-9_%+][A-Za-z0-9._%+-]{0,63}@[A-Za-z0-9-]{1,63}(?:\.[A-Za-z0-9-]{1,63})+"
IPV4 = r"(?<![0-9.])(?:[0-9]{1,3}\.){3}[0-9]{1,3}(?![0-9]|\.[0-9])"
NATIONAL = r"(?<![0-9.+-])\(?0[0-9]{2,4}\)?[ /-][0-9]{3,4}[ -][0-9]{3,4}(?![0-9]|[.-][0-9])"
PHONE = r"\+[0-9]{1,3}[ .-]?\(?[0-9]{2,4}\)?(?:(?:[ .-]?[0-9]{3,4}){2}|(?:[ .-]?[0-9]{2}){3,4})(?![0-9])"
CARD = r"(?<![0-9])(?:[0-9]{4}[ -]?){3}[0-9]{4}(?![0-9])"
TITLE = r"(?:Mr|Mrs|Ms|Miss|Dr|Prof|Herr|Frau|Mme|Señor|Señora|Sr|Sra|Г-н|Г-жа)"
NAME = r"(?<!\p{L})" + TITLE + r"\.? \p{Lu}\p{Ll}+(?: \p{Lu}\p{Ll}+)?"
ENTITY = "|".join([EMAIL, IPV4, PHONE, CARD, NATIONAL, NAME])
_FEMALE = r"^(?:Mrs|Ms|Miss|Frau|Mme|Señora|Sra|Г-жа)\b"

#: Draws before numbers of one length change places.
DRAWS = 8
#: Numbers that change places within one group, about.
EXCHANGED = 1000

#: Syllables that names are built from, and the endings of first names by gender.
SYLLABLES = {"latin": "ba be bi bo da de di do ka ke ki ko la le li lo".split(),
             "cyrillic": "ба бе би бо да де ди до ка ке ки ко ла ле ли ло".split()}
ENDINGS = {("f", "latin"): "na", ("m", "latin"): "n", ("f", "cyrillic"): "на", ("m", "cyrillic"): "н"}


def _kind(entity: Column) -> Column:
    return (F.when(entity.contains("@"), "email").when(entity.rlike(r"^\p{L}"), "name")
            .when(entity.rlike("^" + IPV4 + "$"), "ip").otherwise("number"))


def _parts(entity: Column) -> Column:
    """The (kind, identity) that mentions of ``entity`` share, one for each of its parts.

    A number is told by its digits, an address by its letters, and a name by its first name,
    with the gender of the title, and its surname.
    """
    part = lambda kind, identity: F.struct(F.lit(kind).alias("kind"), identity.alias("identity"))
    words, kind = F.split(entity, " "), _kind(entity)
    surname, first = part("surname", F.element_at(words, -1)), F.element_at(words, 2)
    given = F.when(entity.rlike(_FEMALE), part("f", first)).otherwise(part("m", first))
    return (F.when(kind == "number", F.array(part("number", F.regexp_replace(entity, "[^0-9]", ""))))
            .when(kind == "email", F.array(part("email", F.lower(entity)))).when(kind == "ip", F.array(part("ip", entity)))
            .when(F.size(words) > 2, F.array(given, surname)).otherwise(F.array(surname)))


def _draw(identity: Column, kind: Column, key: str, attempt: int) -> Column:
    """A surrogate for each identity; other attempts give other ones, from a wider range."""
    digest = F.sha2(F.concat_ws("|", F.lit(key), kind, identity, F.lit(str(attempt))), 512)
    nibble = lambda i: F.conv(F.substring(digest, i, 1), 16, 10).cast("int")
    # Decimal digits from the digest, repeated for numbers longer than it.
    digits = F.concat(F.substring(identity, 1, 1),  # keeps the country or card network
                      F.substring(F.repeat(F.translate(digest, "abcdef", "012345"), 4), F.lit(2), F.length(identity) - 1))
    byte = lambda i: F.conv(F.substring(digest, i, 2), 16, 10)
    name = lambda script, n: F.initcap(F.concat(*[F.array(*map(F.lit, SYLLABLES[script]))[nibble(i)] for i in range(2, 2 + n + attempt)]))
    by_script = lambda f: F.when(identity.rlike(r"\p{IsCyrillic}"), f("cyrillic")).otherwise(f("latin"))
    first = lambda gender: by_script(lambda s: F.concat(name(s, 2), F.lit(ENDINGS[gender, s])))
    address = F.substring(F.translate(digest, "0123456789", "ghijklmnop"), 1, 12 + attempt)
    return (F.when(kind == "email", F.concat(address, F.lit("@example.org")))
            .when(kind == "ip", F.concat_ws(".", F.lit("10") if attempt < 2 else byte(7), byte(1), byte(3), byte(5)))
            .when(kind == "surname", by_script(lambda s: name(s, 6)))
            .when(kind == "f", first("f")).when(kind == "m", first("m")).otherwise(digits))


def _exchange(waiting: DataFrame, key: str) -> DataFrame:
    """(kind, identity, surrogate): entities of one kind and length take each other's place, in small groups."""
    like = ["kind", "length"]
    sized = waiting.select("kind", "identity", F.length("identity").alias("length"), F.xxhash64(F.lit(key), "identity").alias("at"))
    groups = sized.groupBy(*like).agg(F.ceil(F.count("*") / EXCHANGED).alias("groups"))
    ring = Window.partitionBy(*like, "group").orderBy("at", "identity")
    everyone = ring.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    return (sized.join(groups, like).withColumn("group", F.pmod("at", "groups"))
            .select("kind", "identity", F.coalesce(F.lead("identity").over(ring), F.first("identity").over(everyone)).alias("surrogate"))
            .where("surrogate <> identity"))


def assign_surrogates(entities: DataFrame, key: str) -> DataFrame:
    """(kind, identity, surrogate) for distinct ``entities`` (kind, identity); no two of a kind alike.

    None is a real one but for numbers and addresses that change places.
    """
    waiting, done, attempt = entities, None, 0
    real = entities.select("kind", F.col("identity").alias("surrogate"))
    while True:
        drawn = waiting.withColumn("surrogate", _draw(F.col("identity"), F.col("kind"), key, attempt))
        taken = real if done is None else real.union(done.select("kind", "surrogate"))
        free = drawn.join(taken, ["kind", "surrogate"], "left_anti")
        winners = free.groupBy("kind", "surrogate").agg(F.min("identity").alias("identity")).select("kind", "identity", "surrogate")
        winners = cut_lineage(winners)
        done = winners if done is None else done.union(winners)
        waiting = cut_lineage(waiting.join(winners, ["kind", "identity"], "left_anti"))
        if waiting.isEmpty():
            return done
        attempt += 1
        if attempt >= DRAWS:
            swapped = cut_lineage(_exchange(waiting, key))
            # One left alone in its length has nobody to change with and keeps what it is.
            alone = waiting.join(swapped, ["kind", "identity"], "left_anti").withColumn("surrogate", F.col("identity"))
            return done.union(swapped).union(alone)


def _in_format(entity: Column, digits: Column) -> Column:
    """``entity`` with its digits replaced in turn by ``digits``."""
    start = F.struct(F.lit("").alias("text"), F.lit(1).alias("next"))
    step = lambda s, c: F.when(c.rlike("[0-9]"), F.struct(F.concat(s["text"], F.substring(digits, s["next"], F.lit(1))).alias("text"),
                                                          (s["next"] + 1).alias("next"))
                               ).otherwise(F.struct(F.concat(s["text"], c).alias("text"), s["next"].alias("next")))
    return F.aggregate(F.split(entity, ""), start, step, lambda s: s["text"])


def replace_personal_data(docs: DataFrame, key: str) -> DataFrame:
    """``docs`` with surrogates in ``text``, and ``n_replaced``, the number of mentions replaced."""
    row = [F.col("doc_id"), F.xxhash64("text").alias("text_key")]
    found = stored(docs.select(*row, F.regexp_extract_all("text", F.lit(ENTITY), F.lit(0)).alias("entities"))
                   .where(F.size("entities") > 0).distinct(), "entities")
    mentions = found.select("doc_id", "text_key", F.posexplode("entities").alias("place", "entity"))
    named = mentions.select("*", F.posexplode(_parts(F.col("entity"))).alias("nth", "part")).select("*", "part.*")
    surrogates = assign_surrogates(cut_lineage(named.select("kind", "identity").distinct()), key)
    title = F.regexp_extract("entity", r"^\S+", 0)
    shown = (F.when(F.col("kind") == "number", _in_format(F.col("entity"), F.col("surrogate")))
             .when(F.col("kind").isin("email", "ip"), F.col("surrogate"))
             .when(F.col("nth") == 0, F.concat_ws(" ", title, "surrogate")).otherwise(F.concat(F.lit(" "), F.col("surrogate"))))
    replaced = (named.join(surrogates, ["kind", "identity"]).select("doc_id", "text_key", "place", "nth", shown.alias("shown"))
                .groupBy("doc_id", "text_key").agg(F.array_sort(F.collect_list(F.struct("place", "nth", "shown"))).alias("parts")))
    # A first name and its surname follow each other; the text between mentions goes before the first part of each.
    text, parts = F.col("docs.text"), F.col("new.parts")
    firsts = F.filter(parts, lambda p: p["nth"] == 0)
    between = F.split(text, ENTITY, -1)
    joined = F.concat(F.array_join(F.transform(parts, lambda p: F.when(p["nth"] == 0, F.concat(between[p["place"]], p["shown"]))
                                               .otherwise(p["shown"])), ""), F.element_at(between, -1))
    columns = [F.when(parts.isNull(), text).otherwise(joined).alias(c) if c == "text" else F.col(f"docs.`{c}`")
               for c in docs.columns if c != "n_replaced"]
    same = F.col("docs.doc_id").eqNullSafe(F.col("new.doc_id")) & (F.xxhash64(text) == F.col("new.text_key"))
    return (docs.alias("docs").join(replaced.alias("new"), same, "left")
            .select(*columns, F.when(parts.isNull(), 0).otherwise(F.size(firsts)).alias("n_replaced")))

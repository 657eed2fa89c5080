"""Surrogates for personal data.

Mail addresses, telephone, card and social security numbers, internet
addresses, credentials and names of people are replaced by invented ones of
the same kind.  A surrogate is drawn with a secret key from what is
replaced: its digits, letters and their case stay digits, letters and case,
card numbers keep a valid check digit, and a name is replaced by a name of
the same gender and script.  People are found by a given name or a title in
front of their family name.  All mentions of one value get one surrogate,
however they are written; surrogates that two values share, or that are
themselves found in the texts, are drawn again.

All steps are DataFrame operations; no Python runs in the tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plansight.llm.given_names import FOUND_NAMES
from plansight.llm.rows import free_names
from plansight.session import Scratch, materialize

#: Given names that surrogates are drawn from, by script and gender.
GIVEN_NAMES = {
    ("latin", "f"): ["Mary", "Anna", "Emma", "Laura", "Sarah", "Julia", "Marie", "Sophie", "Lucia", "Carmen", "Elena", "Claire"],
    ("latin", "m"): ["John", "Peter", "Paul", "Thomas", "David", "James", "Michael", "Robert", "Carlos", "Pierre", "Hans", "Luis"],
    ("cyrillic", "f"): ["Анна", "Мария", "Елена", "Ольга", "Наталья", "Ирина"],
    ("cyrillic", "m"): ["Иван", "Сергей", "Алексей", "Дмитрий", "Андрей", "Павел"],
    ("greek", "f"): ["Μαρία", "Ελένη", "Άννα", "Σοφία"],
    ("greek", "m"): ["Γιώργος", "Νίκος", "Πέτρος", "Κώστας"],
}
#: Syllables of invented family names.
SYLLABLES = {
    "latin": ["ba", "del", "far", "gor", "hin", "kel", "lam", "mor", "nes", "pol", "rin", "sal", "tor", "ven", "wil", "zan"],
    "cyrillic": ["ба", "вел", "гор", "дан", "зар", "кел", "лам", "мор", "нес", "пол", "рин", "сал", "тор", "фен", "хин", "шар"],
    "greek": ["βα", "γορ", "δελ", "ζαν", "θιν", "κελ", "λαμ", "μορ", "νεσ", "πολ", "ριν", "σαλ", "τορ", "φαρ", "χεν", "ψιλ"],
}

#: What credentials are called in front of = or :, with further parts as in secret_access_key.
SECRET_NAMES = (r"(?:(?i:p(?:ass(?:word|wd|wort|phrase|code)|wd)|kennwort|contrase[ñÑ]a|mot de passe|secret|token|credential"
                r"|(?:a(?:pi|ccess|ccount|uth)|private|encryption|signing|client)[ _-]?key)|[Пп]ароль|ПАРОЛЬ|[Κκ]ωδικός|ΚΩΔΙΚΟΣ)")
#: A secret in quotes, or up to the next blank; masked ones (only signs) are none.
SECRET = r"""(?:"(?=[^"\n]*[\p{L}\p{N}])[^"\n]{6,}"|'(?=[^'\n]*[\p{L}\p{N}])[^'\n]{6,}'|["']?(?=[^\s"',;]*[\p{L}\p{N}])[^\s"',;]{6,})"""
#: All that stands in front of the secret itself.
SECRET_SIGN = rf"""{SECRET_NAMES}[sS]?(?:[_-]\w{{1,20}}){{0,3}}["']?\s{{0,3}}(?:=>|:=|[=:])\s{{0,3}}"""

#: Letters that are often written without their accents, above all in capitals.
ACCENTS = str.maketrans("áàâäãåéèêëíìîïóòôöõúùûüñçёάέήίόύώϊϋΐΰς", "aaaaaaeeeeiiiiooooouuuunceαεηιουωιυιυσ")


def _any_of(words: set[str]) -> str:
    """A pattern of these words that reads common beginnings once."""
    heads: dict[str, set[str]] = {}
    for word in words - {""}:
        heads.setdefault(word[0], set()).add(word[1:])
    parts = "|".join(head + _any_of(tails) for head, tails in sorted(heads.items()))
    return "" if not parts else f"(?:{parts})" + "?" * ("" in words)


def _person_pattern() -> str:
    names = {n for found in FOUND_NAMES.values() for n in found}
    names |= {n[0].lower().translate(ACCENTS).upper() + n[1:].translate(ACCENTS) for n in names}
    names |= {n[:-1] + "ς" for n in names if n.endswith("σ")}
    given = _any_of(names | {n.upper() for n in names}) + r"(?:-\p{Lu}\p{L}+)?(?!\p{L})"
    gap = r"(?:[ \u00a0]{1,3}|\s)"
    titles = ("Mrs?|Ms|Miss|Mx|Dr|Prof|Professor|Sir|Herrn?|Frau|Mme|Mlle|Monsieur|Madame|Mademoiselle|Sra?|Srta|Señora?|Señorita|Don|Doña"
              "|MRS?|MS|MISS|DR|PROF|SIR|HERRN?|FRAU|MME|MLLE|MONSIEUR|MADAME|SRA?|SRTA|SEÑORA?|DON|DOÑA"
              "|[Гг]осподин|[Гг]оспожа|[Гг]-н|[Гг]-жа|[Κκ]ύριος|[Κκ]υρία|[Κκ]ύριε")
    # Words in capitals that can follow a name but are none.
    other = (rf"(?!(?:{titles}|(?iu:and|or|the|is|was|has|had|in|of|on|to|at|for|with|und|oder|der|die|das|ist|war|hat|mit|et|ou|est|dans"
             r"|y|es|en|con|el|los|las|les|que|qui|er|sie|he|she|и|или|в|на|και|η|ο))(?!\p{L}))")
    family = other + r"(?:[DLOdl]['’])?(?:\p{Lu}\p{Ll}+(?:[-'’]?\p{Lu}\p{Ll}+)*+|(?:Mc|Mac)?\p{Lu}{2,}+(?:[-'’]\p{Lu}{2,}+)*+)(?!\p{L})"
    link = rf"(?:(?iu:(?:van|von|de)(?:{gap}(?:der|den|la|las|los))?|del|di|da|du|dos|ten|zu|bin|ibn){gap})?"
    second = (r"(?iu:García|Garcia|González|Gonzalez|Rodríguez|Rodriguez|Fernández|Fernandez|López|Lopez|Martínez|Martinez|Sánchez|Sanchez"
              r"|Pérez|Perez|Gómez|Gomez|Martín|Jiménez|Jimenez|Ruiz|Hernández|Hernandez|Díaz|Diaz|Moreno|Muñoz|Álvarez|Alvarez|Romero"
              r"|Alonso|Gutiérrez|Gutierrez|Navarro|Torres|Domínguez|Dominguez|Vázquez|Vazquez|Ramos|Gil|Ramírez|Ramirez|Serrano|Blanco"
              r"|Molina|Morales|Suárez|Suarez|Ortega|Delgado|Castro|Ortiz|Rubio|Flores|Reyes|Cruz|Herrera|Medina|Vargas|Castillo)(?!\p{L})")
    named = rf"{given}(?:{gap}{given}){{0,2}}(?:{gap}\p{{Lu}}\.?){{0,2}}{gap}{link}{family}(?:{gap}(?:y{gap})?{second})?"
    titled = (rf"(?<=(?<!\p{{L}})(?:(?:{titles})\.?|M\.|κ\.)[ \u00a0])(?:\p{{Lu}}\.{gap}?){{0,3}}"
              rf"{link}{family}(?:{gap}{link}{family})?")
    return rf"(?:(?=\p{{Lu}})(?<![\p{{L}}\p{{N}}_])(?:{named}|{titled})|(?=(?:v[ao]n|d[eiau]l?|dos|ten|zu|bin|ibn)[ \u00a0]){titled})"


PERSON = _person_pattern()

#: Signs and digits of telephone numbers: with area codes of three digits, with a
#: country code, and as written within France, Spain, Germany and Britain.
AREA_CODE_FORM = r"(?:\+\d{1,3}[ .-]?)?(?:\(\d{3}\)|\d{3})[ .-]\d{3}[ .-]\d{4}"
NEXT_DIGIT = r"(?:[ \u00a0.()/-]{0,3}\d)"
TELEPHONE = (rf"(?<![\d+])(?:{AREA_CODE_FORM}"
             rf"|(?:\+|00[ \u00a0]?(?=[1-9]\d{{0,2}}[ \u00a0.(/-]))(?:(?:1|7|30){NEXT_DIGIT}{{10}}|3[34](?:[ \u00a0]?\(0\))?{NEXT_DIGIT}{{9}}"
             rf"|44(?:[ \u00a0]?\(0\))?{NEXT_DIGIT}{{9,10}}|[1-9]\d{{0,2}}{NEXT_DIGIT}{{6,12}})"
             r"|0[1-9](?:[ \u00a0.-]\d{2}){4}|[6-9]\d{2}(?:[ \u00a0]\d{2}){3}|(?:0\d{2,4}[ /-]|\(0\d{2,4}\) ?)\d{3,4}[ -]?\d{3,5})(?!\d)")
COUNTRY_CODE = r"(?:1|7|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|\d{3})"

#: Kinds in the order in which they are tried at one place of a text.
PATTERNS = {
    "mail": r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]++@[A-Za-z0-9-][A-Za-z0-9.-]*\.[A-Za-z]{2,}",
    "password": SECRET_SIGN + SECRET,
    "access_key": r"\bAKIA[0-9A-Z]{16}\b",
    "internet_address": r"(?<![\d.])(?:\d{1,3}\.){3}\d{1,3}(?![\d.]*\d)",
    "card": r"(?<!\d)\d{4}[ -]?\d{4}[ -]?\d{4}[ -]?\d{4}(?!\d)",
    "social_security": r"(?<![\d-])\d{3}-\d{2}-\d{4}(?![\d-])",
    "telephone": TELEPHONE,
    "person": PERSON,
}
ANY = "|".join(f"(?:{p})" for p in PATTERNS.values())
#: Cheap test for texts that can hold any of these.
HINT = rf"[0-9@]|{SECRET_NAMES}|{PERSON}"
#: Draws after which surrogates grow by a character with every further draw, so that free ones always remain.
USUAL_DRAWS = 8
HEXADECIMAL = r"^(?:[0-9a-f]{16,}|[0-9A-F]{16,})$"
NUMBERS = ("card", "social_security", "telephone")


def _text_key(text: Column) -> Column:
    return F.md5(F.coalesce(text, F.lit("")))


def _plain(text: Column) -> Column:
    """Lower case without accents."""
    accented, plain = ("".join(map(chr, side)) for side in (ACCENTS.keys(), ACCENTS.values()))
    return F.translate(F.lower(text), accented, plain)


def _kind(mention: Column) -> Column:
    out = F.lit("person")
    for kind in reversed([k for k in PATTERNS if k != "person"]):
        out = F.when(mention.rlike(f"^(?:{PATTERNS[kind]})$"), F.lit(kind)).otherwise(out)
    return out


def _secret(mention: Column) -> Column:
    """A credential without its name and quotes."""
    return F.regexp_replace(mention, rf"""^{SECRET_SIGN}["']?|["']$""", "")


def _value(kind: Column, mention: Column) -> Column:
    """What is meant, however it is written: the digits of a number without
    its country code, the secret of a credential, other kinds in lower case
    with single spaces, names without accents.  Case tells secrets apart unless they are hexadecimal."""
    digits = F.regexp_replace(mention, r"\D", "")
    secret = _secret(mention)
    number = (F.when(mention.rlike(f"^{AREA_CODE_FORM}$"), F.right(digits, F.lit(10)))
              .when(mention.rlike(r"^(?:\+|00)"), F.regexp_replace(digits, f"^(?:00)?{COUNTRY_CODE}0?", ""))
              .otherwise(F.regexp_replace(digits, "^0", "")))
    return (F.when(kind == "telephone", number).when(kind.isin(*NUMBERS), digits)
            .when(kind == "password", F.when(secret.rlike(HEXADECIMAL), F.lower(secret)).otherwise(secret))
            .when(kind == "access_key", mention)
            .when(kind == "person", F.regexp_replace(_plain(mention), r"[\s\u00a0]+", " "))
            .otherwise(F.lower(mention)))


def _digit(stream: Column, i: Column) -> Column:
    """The i-th keyed decimal digit, from two hexadecimal ones."""
    return F.pmod(F.conv(F.substr(stream, F.pmod(i * 2, F.lit(126)) + 1, F.lit(2)), 16, 10).cast("int"), F.lit(10))


def _scrambled(text: Column, stream: Column) -> Column:
    """Digits for digits and letters for letters of the same case; long
    hexadecimal texts stay hexadecimal."""
    letters = F.when(text.rlike(HEXADECIMAL), F.lit(6)).otherwise(F.lit(26))

    def swap(i: Column) -> Column:
        char = F.substr(text, i, F.lit(1))
        code = F.conv(F.substr(stream, F.pmod(i * 2, F.lit(126)) + 1, F.lit(2)), 16, 10).cast("int")
        return (F.when(char.rlike(r"\p{Nd}"), F.pmod(code, F.lit(10)).cast("string"))
                .when(char.rlike(r"[\p{L}&&[^\p{Lu}]]"), F.char(F.lit(97) + F.pmod(code, letters)))
                .when(char.rlike(r"\p{Lu}"), F.char(F.lit(65) + F.pmod(code, letters)))
                .otherwise(char))
    return F.array_join(F.transform(F.sequence(F.lit(1), F.greatest(F.length(text), F.lit(1))), swap), "")


def _card(text: Column, stream: Column) -> Column:
    """A number with the same first digit and a valid last one (Luhn)."""
    body = F.concat(F.left(text, F.lit(1)), F.substr(_scrambled(text, stream), F.lit(2), F.length(text) - 2))
    def worth(i: Column) -> Column:
        digit = F.substr(body, i, F.lit(1)).cast("int")
        twice = F.pmod(F.length(body) - i, F.lit(2)) == 0
        return F.when(twice, digit * 2 - F.when(digit > 4, 9).otherwise(0)).otherwise(digit)
    total = F.aggregate(F.transform(F.sequence(F.lit(1), F.length(body)), worth), F.lit(0), lambda a, b: a + b)
    return F.concat(body, F.pmod(-total, F.lit(10)).cast("string"))


def _person(value: Column, stream: Column, attempt: int) -> Column:
    """A given name of the same script and gender, and an invented family name.
    A family name alone gets one of the same script; unknown given names,
    found by a title, get invented ones that fit any gender.  Family names
    grow by a syllable with every attempt."""
    given = F.regexp_extract(value, r"^[^ -]+", 0)
    number = lambda i: F.conv(F.substr(stream, F.lit(1 + 4 * i), F.lit(4)), 16, 10).cast("int")
    pick = lambda names, i: F.element_at(F.array(*map(F.lit, names)), F.pmod(number(i), F.lit(len(names))) + 1)
    invented = lambda script, places: F.initcap(F.concat(*[pick(SYLLABLES[script], i) for i in places]))
    family = lambda script: invented(script, range(1, min(5 + attempt, 30)))
    script_of = lambda make: (F.when(value.rlike(r"\p{IsCyrillic}"), make("cyrillic")).when(value.rlike(r"\p{IsGreek}"), make("greek"))
                              .otherwise(make("latin")))
    out = F.when(~value.contains(" "), script_of(family))
    for (script, gender), names in FOUND_NAMES.items():
        out = out.when(given.isin(*{n.lower().translate(ACCENTS) for n in names}),
                       F.concat_ws(" ", pick(GIVEN_NAMES[script, gender], 0), family(script)))
    return out.otherwise(script_of(lambda script: F.concat_ws(" ", invented(script, (30, 31)), family(script))))


def _surrogate(key: str, kind: Column, value: Column, attempt: int) -> Column:
    more = "0" * (attempt + 1 - USUAL_DRAWS)
    longer = F.concat(value, F.lit(more))
    stream = F.concat(*[F.sha2(F.concat_ws("\x1f", F.lit(f"{key}/{i}"), kind, value, F.lit(str(attempt))), 256) for i in (0, 1)])
    part = lambda i: F.pmod(F.conv(F.substr(stream, F.lit(1 + 4 * i), F.lit(4)), 16, 10).cast("int"), F.lit(256)).cast("string")
    # Private addresses, then reserved ones, then those of the next version set aside for examples.
    if attempt == 0:
        address = F.concat_ws(".", F.lit("10"), part(0), part(1), part(2))
    elif attempt < USUAL_DRAWS:
        address = F.concat_ws(".", (F.pmod(part(3).cast("int"), F.lit(16)) + 240).cast("string"), part(0), part(1), part(2))
    else:
        address = F.concat_ws(":", F.lit("2001:db8"), *[F.substr(stream, F.lit(1 + 4 * i), F.lit(4)) for i in range(6)])
    return (F.when(kind == "mail", F.concat(_scrambled(F.concat(F.substring_index(value, "@", 1), F.lit(more)), stream), F.lit("@"),
                                            F.left(F.sha2(F.concat(F.lit(key), F.substring_index(value, "@", -1)), 256), F.lit(8)),
                                            F.lit(".example")))
            .when(kind == "internet_address", address)
            .when(kind == "card", _card(longer, stream))
            .when(kind == "social_security", F.concat(F.lit("9"), F.substr(_scrambled(longer, stream), F.lit(2))))
            .when(kind == "telephone", F.concat(F.lit("2"), F.substr(_scrambled(longer, stream), F.lit(2))))
            .when(kind == "access_key", F.concat(F.lit("AKIA"), F.substr(_scrambled(longer, stream), F.lit(5))))
            .when(kind == "password", _scrambled(longer, stream))
            .otherwise(_person(value, stream, attempt)))


def _written(kind: Column, mention: Column, value: Column, surrogate: Column) -> Column:
    """The surrogate in the form of the mention: numbers with the same signs
    between the digits, secrets behind the same name and in the same quotes,
    names in capitals where the mention is."""
    digits = F.concat(F.regexp_replace(mention, r"\D", ""))
    all_digits = F.concat(F.left(digits, F.length(digits) - F.length(value)), surrogate)
    between = F.split(mention, r"\d", -1)
    number = F.array_join(F.zip_with(between, F.split(all_digits, ""), lambda a, b: F.concat(
        F.coalesce(a, F.lit("")), F.coalesce(b, F.lit("")))), "")
    secret = _secret(mention)
    start = F.regexp_extract(mention, rf"""^{SECRET_SIGN}["']?""", 0)
    end = F.substr(mention, F.length(start) + F.length(secret) + 1)
    return (F.when(kind.isin(*NUMBERS), number)
            .when(kind == "password", F.concat(start, F.when(secret == F.upper(secret), F.upper(surrogate)).otherwise(surrogate), end))
            .when((kind == "person") & (mention == F.upper(mention)), F.upper(surrogate)).otherwise(surrogate))


def surrogate_table(values: DataFrame, key: str) -> DataFrame:
    """(kind, value, surrogate) with a surrogate of its own for each of the
    distinct (kind, value), none of which is a value itself.

    Clashing ones are drawn again until none is left: in each round the
    smallest value of a clash keeps its surrogate.  Later draws have more to
    choose from than earlier ones, so any number of values gets surrogates."""
    spark = values.sparkSession
    with Scratch(spark, "surrogates") as scratch:
        done, attempt = None, 0
        originals = values.select("kind", _plain(F.col("value")).alias("surrogate"))
        # Drawing takes long for few bytes, so the values are dealt over many tasks.
        left = values.repartition(int(spark.conf.get("spark.sql.shuffle.partitions")))
        while True:
            drawn = scratch.table(left.withColumn("surrogate", _surrogate(key, F.col("kind"), F.col("value"), attempt)))
            taken = originals if done is None else originals.union(done.select("kind", _plain(F.col("surrogate"))))
            free = drawn.withColumn("drawn", F.col("surrogate")).withColumn("surrogate", _plain(F.col("surrogate"))).join(
                taken, ["kind", "surrogate"], "left_anti")
            first = free.groupBy("kind", "surrogate").agg(F.min(F.struct("value", "drawn")).alias("first")).select(
                "kind", "first.value", F.col("first.drawn").alias("surrogate"))
            done = scratch.table(first if done is None else done.union(first))
            left = scratch.table(drawn.select("kind", "value").join(done, ["kind", "value"], "left_anti"))
            attempt += 1
            if left.isEmpty():
                return materialize(done, "surrogates")


def replace_personal_data(docs: DataFrame, key: str, text: str = "text") -> DataFrame:
    """``docs`` with surrogates in column ``text``, and column ``n_replaced``.

    ``key`` is the secret that surrogates are drawn with; the same key gives
    the same surrogates for the same texts.  Texts without personal data,
    empty and null ones stay as they are.  A column ``n_replaced`` of the
    input is replaced."""
    docs = docs.drop("n_replaced")
    text_key, pieces, mentioned = free_names(docs, "text_key", "surrogates", "mentions")
    spark = docs.sparkSession
    # Only texts with personal data are written and shuffled; the others pass through.
    holds = F.coalesce(F.col(text).rlike(HINT) & F.col(text).rlike(ANY), F.lit(False))
    affected = materialize(docs.where(holds).withColumn(text_key, _text_key(F.col(text))).withColumn(
        mentioned, F.regexp_extract_all(text, F.lit(ANY), 0)), "texts_with_personal_data")
    with Scratch(spark, "mentions") as scratch:
        mentions = scratch.table(
            affected.select(F.col(text_key).alias("text_key"), F.posexplode(mentioned).alias("position", "mention"))
            .withColumn("kind", _kind(F.col("mention"))).withColumn("value", _value(F.col("kind"), F.col("mention"))))
        table = surrogate_table(mentions.select("kind", "value").distinct(), key)
        written = mentions.join(table, ["kind", "value"]).select(
            "text_key", "position", _written(*map(F.col, ("kind", "mention", "value", "surrogate"))).alias("surrogate"))
        # A set, because texts that are found twice give the same mentions twice.
        lists = materialize(written.groupBy("text_key").agg(F.array_sort(F.collect_set(
            F.struct("position", "surrogate"))).getField("surrogate").alias("surrogates")), "surrogate_lists").toDF(text_key, pieces)
    between = F.split(F.col(text), ANY, -1)
    rebuilt = F.array_join(F.zip_with(between, F.col(pieces), lambda a, b: F.concat(a, F.coalesce(b, F.lit("")))), "")
    replaced = affected.join(lists, text_key).select(
        *[rebuilt.alias(c) if c == text else F.col(f"`{c}`") for c in docs.columns], F.size(pieces).alias("n_replaced"))
    return docs.where(~holds).withColumn("n_replaced", F.lit(0)).union(replaced)

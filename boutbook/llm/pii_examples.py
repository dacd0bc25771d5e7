"""Synthetic labelled sentences for training the PII model when no hand-labelled data exists.

Sentences are in English, German, French and Spanish. The model does not use the lists below
directly: it learns context keywords from whatever sentences it is trained on.
"""

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_join,
    call_function,
    coalesce,
    col,
    concat,
    create_map,
    length,
    lit,
    regexp_replace,
    sequence,
    split,
    struct,
    transform,
    when,
)

from boutbook.llm.rows import pick_by_hash

# The alphabet for each placeholder in a format. All other characters are literals.
PLACEHOLDER_ALPHABETS = {
    "#": string.digits,
    "&": string.digits + "abcdef",
    "~": string.ascii_lowercase,
    "^": string.ascii_uppercase,
}
# Formats that are PII in any context.
UNAMBIGUOUS_FORMATS = {
    "spelled_email": (
        *(
            "~~~~ [at] ~~~~~~ [dot] com",
            "~~~.~~~~~(at)~~~~~.org",
            "~~~~~## at ~~~~ dot net",
        ),
        *(
            "~~~~~~~ AT ~~~~~ DOT ~~ DOT ~~",
            "~.~~~~~~ (at) ~~~-~~~~ (dot) de",
            "~~~[at]~~~.fr",
        ),
    ),
    "ipv6": ("2&&&" + ":&&&&" * 7, "2&&&:&&&::&&&&:&&&:&&&&", "2&&&:&&&:&::&&"),
    "local_phone": ("(###) ###-####",),
    "iban": (
        *(
            "^^## #### #### #### #### ##",
            "^^## ^^^^ #### #### #### ##",
            "^^" + "#" * 20,
        ),
        *("^^##" + " ####" * 5, "^^##" + " ####" * 5 + " ###", "^^##^^^^" + "#" * 10),
    ),
}
# Formats that are PII unless a context keyword such as "invoice" indicates otherwise.
LIKELY_PII_FORMATS = {
    "card_like": ("4### #### #### ####", "5###-####-####-####", "3### ###### #####"),
    "local_phone": (
        *(
            "###-###-####",
            "1-###-###-####",
            "###.###.####",
            "0## #### ####",
            "0###/#######",
        ),
        *("0# ## ## ## ##", "0#.##.##.##.##", "(0##) #######"),
    ),
    "national_id": ("###-##-####",),
}
# Formats that are PII only near a context keyword for their kind.
AMBIGUOUS_FORMATS = {
    "spelled_email": (
        "~~~~~ at ~~~~~~.com",
        "~~ at ~~~.~~~~~~",
        "~~~~~~~~ at ~~~~~~~.org",
    ),
    "card_like": (
        "#" * 13,
        "#" * 15,
        "#" * 16,
        "4" + "#" * 15,
        "#" * 19,
        "####.####.####.####",
    ),
    "local_phone": (
        *(
            "#" * 8,
            "#" * 9,
            "#" * 10,
            "0" + "#" * 9,
            "0" + "#" * 10,
            "0" + "#" * 11,
            "###-####",
        ),
        *(
            "### ### ####",
            "### ### ###",
            "### ## ## ##",
            "0### #######",
            "0#### ######",
        ),
        *("0## ########", "0##-#######", "## ### ## ##"),
    ),
    "national_id": (
        *("#" * 9, "### ## ####", "#" * 11, "## ### ### ###", "########^", "^#######^"),
        *("^########", "^^######^", "# ## ## ## ### ### ##", "#" * 15, "### ### ###"),
    ),
    "birth_date": (
        *(
            "19##-0#-1#",
            "200#-1#-2#",
            "2#.0#.19##",
            "0#.1#.200#",
            "#/1#/19##",
            "0#/2#/##",
        ),
        *(
            "1#/0#/19##",
            "^~~~~ 1#, 19##",
            "^~~ #, 200#",
            "# ~~~~~~ 19##",
            "1#. ^~~~ 19##",
        ),
        *("2# de ~~~~~ de 19##", "1# ^~~~~~~ 19##"),
    ),
}
# Formats that are never PII: versions, timestamps, amounts, ISBNs, coordinates and hashes.
HARMLESS_FORMATS = (
    *(
        "#.#.#",
        "#.##.###",
        "##.#.#####.###",
        "###.###.###.###",
        "###.##.###.##",
        "##.###.#.###",
    ),
    *(
        "1#:3#:5#",
        "20##-0#-1# 1#:3#:5#",
        "19##-20##",
        "# ### ###.##",
        "#######.##",
        "#" * 6,
    ),
    *(
        "978-#-###-#####-#",
        "##.#######",
        "0." + "#" * 14,
        "## ## # ### ## # ##",
        "#### #### ####",
    ),
    *(
        "###-#### ##.###.##.###",
        "###.## ###.## ###.##",
        "#### ###.###.#.## ##",
        "##-## ##-##",
    ),
    *(
        "&" * 40,
        "&&&a#########f&&&",
        "c#############e&&",
        "^^##^^^^^#^^",
        "&&:&&:&&:&&:&&:&&",
    ),
)
# Context keywords for each PII kind. The empty key holds the keywords for non-PII numbers.
FIELD_NAMES = {
    "spelled_email": """email, e-mail, mail, mailbox, write, inbox, courriel, écrivez, correo,
        escribe, schreib""",
    "card_like": """card, credit card, debit card, visa, mastercard, amex, cardholder, cc,
        Kreditkarte, Karte, Kartennummer, carte, carte bancaire, tarjeta, tarjeta de crédito""",
    "local_phone": """phone, phones, phoned, telephone, tel, call, called, calling, dial, ring,
        reach, text, contact, mobile, cell, cellphone, landline, fax, voicemail, WhatsApp, SMS,
        Telefon, Handy, Handynummer, Mobil, Rufnummer, ruf, rufen, anrufen, erreichbar, Festnetz,
        téléphone, tél, portable, appelez, appeler, joindre, joignable, teléfono, tfno, móvil,
        celular, llame, llamar, llámame""",
    "national_id": """SSN, SSNs, social security, taxpayer, tax id, TIN, passport, national id,
        national insurance, identity, driver's licence, Steuer-ID, Ausweis, Personalausweis,
        Reisepass, Sozialversicherung, sécurité sociale, passeport, NIR, DNI, NIE, NIF, pasaporte,
        cédula""",
    "birth_date": """born, birth, birthday, DOB, geboren, geb., Geburtsdatum, né, née, naissance,
        nacimiento, nació, nacido, nacida""",
    "": """order, orders, invoice, invoices, receipt, version, build, release, ISBN, serial, ticket,
        tracking, total, part, model, item, product, SKU, barcode, batch, lot, reference, ref, case,
        transaction, confirmation, booking, patent, count, amount, sum, price, cost, costs, revenue,
        sales, sold, budget, population, views, downloads, bytes, rows, records, units, points,
        score, timestamp, seed, error, code, job, process, issue, published, updated, created,
        expires, due, deadline, dollars, euros, km, seconds, Bestellung, Auftrag, Rechnung, Artikel,
        Seriennummer, Sendung, Betrag, Summe, Preis, Umsatz, Anzahl, Einwohner, Euro, Fehler,
        commande, facture, référence, colis, série, montant, prix, habitants, erreur, pedido,
        factura, envío, serie, importe, precio, código, cantidad""",
}
# Template slots: N is the field name, V the values, and O a distractor name further from them.
SENTENCE_TEMPLATES = (
    *(
        "N V",
        "N: V",
        "N:\nV",
        "N=V",
        "N - V",
        "N #V",
        '"N": "V"',
        "N no. V",
        "N number V",
    ),
    *(
        "N is V",
        "My N is V",
        "Her N number is V",
        "The N was V",
        "His N numbers are V",
        "N on V",
    ),
    *(
        "N me on V",
        "Please N us at V",
        "You can N him at V",
        "The N that she gave us is V",
    ),
    *(
        "Our new N, as of today, is V",
        "N in the north on V",
        "Date of N: V",
        "They were N by V",
    ),
    *(
        "V is my N",
        "V is her N number",
        "V was the N",
        "V (N)",
        "V N",
        "Use V as your N",
    ),
    *("V, his N", "N ID V", "Note V as their N"),
    *(
        "Die N lautet V",
        "N-Nr. V",
        "N Sie uns unter V",
        "Meine N ist V",
        "N am V",
        "N mich an: V",
    ),
    *(
        "V ist meine N",
        "Sie wurde am V in Ulm N",
        "Mon N est le V",
        "N au V",
        "Numéro de N : V",
    ),
    *(
        "N le V",
        "V est son N",
        "Mi N es V",
        "Número de N: V",
        "N al V",
        "N el V",
        "V es su N",
    ),
    *(
        "O N V",
        "The O N was V",
        "For the O, N V",
        "About your O: the N is V",
        "O: none, N: V",
    ),
    *(
        "N V for the O",
        "N V about your O",
        "N: V, O: none",
        "Zur O: N V",
        "Pour la O, N V",
    ),
    *(
        "Para el O, N V",
        "Thanks for the O. The N is V",
        "N V. The O follows",
        "V is the N of my O",
    ),
)
SENTENCE_PREFIXES = (
    "",
    "",
    "As we said, ",
    "Thanks.\n",
    "Well, ",
    "Siehe auch ",
    "Row 12: ",
    "- ",
    '"',
)
SEPARATORS = (", ", "; ", " or ", " and ", " / ", " oder ", " ou ", " y ", "\n")
SENTENCE_SUFFIXES = (
    "",
    ".",
    " and so on.",
    ", thanks",
    "\nNext line",
    '"',
    "!!",
    " | ",
    " (see above)",
)


def generate_labelled_sentences(
    spark: SparkSession, count: int = 12_000, seed: int = 0
) -> DataFrame:
    """Generate ``text, spans, template`` rows with one or more values and an optional field name."""

    def fill_placeholder(char: Column, position: Column, item_index: Column) -> Column:
        alphabets = create_map(
            *(lit(part) for pair in PLACEHOLDER_ALPHABETS.items() for part in pair)
        )
        return pick_by_hash(
            split(coalesce(alphabets[char], char), ""), position, item_index
        )

    def generate_value(item_index: Column) -> Column:
        return array_join(
            transform(
                split("form", ""), lambda c, i: fill_placeholder(c, i, item_index)
            ),
            "",
        )

    def render_template_part(part_index: int) -> Column:
        fragment = regexp_replace(
            split("template", "V")[part_index], r"\bO\b", col("other")
        )
        return regexp_replace(fragment, r"\bN\b", col("name"))

    kind, formats, names = (col("case")[i] for i in range(3))
    samples = spark.range(seed * count, (seed + 1) * count)
    samples = samples.withColumn(
        "case", split(pick_by_hash(_build_sampling_cases(), "case"), "\t")
    ).withColumns(
        {
            "form": pick_by_hash(split(formats, "\v"), "form"),
            "name": pick_by_hash(split(names, "\v"), "name"),
            "template": pick_by_hash(SENTENCE_TEMPLATES, "frame"),
            "separator": pick_by_hash(SEPARATORS, "separator"),
            "items": sequence(lit(0), pick_by_hash("00000012", "items").cast("int")),
        }
    )
    distractor = when(col("name") == "", "").otherwise(
        pick_by_hash(_names(*FIELD_NAMES), "other")
    )
    samples = samples.withColumn("other", distractor)
    samples = samples.withColumn(
        "lead",
        concat(pick_by_hash(SENTENCE_PREFIXES, "opening"), render_template_part(0)),
    )

    def build_span(item_index: Column) -> Column:
        start = length("lead") + item_index * length(concat("form", "separator"))
        end = start + length("form")
        return struct(kind.alias("kind"), start.alias("start"), end.alias("end"))

    values = call_function(
        "array_join", transform("items", generate_value), col("separator")
    )
    return samples.select(
        concat(
            "lead",
            values,
            render_template_part(1),
            pick_by_hash(SENTENCE_SUFFIXES, "ending"),
        ).alias("text"),
        when(kind != "", transform("items", build_span))
        .otherwise(array())
        .alias("spans"),
        "template",
    )


def _names(*kinds: str) -> list[str]:
    return [name.strip() for kind in kinds for name in FIELD_NAMES[kind].split(",")]


def _build_sampling_cases() -> list[str]:
    """Build the cases to sample uniformly: a kind (empty for non-PII), formats and field names."""
    non_pii_names = _names("")
    all_names = _names(*FIELD_NAMES)
    cases = [("", HARMLESS_FORMATS, names) for names in ([""], all_names) * 4]
    for kind, formats in UNAMBIGUOUS_FORMATS.items():
        cases += [(kind, formats, [""]), (kind, formats, all_names)]
    for kind, formats in LIKELY_PII_FORMATS.items():
        cases += [
            (kind, formats, [""]),
            (kind, formats, _names(kind)),
            ("", formats, non_pii_names),
        ]
    for kind, formats in AMBIGUOUS_FORMATS.items():
        weight = 1 + len(_names(kind)) // 6
        cases += [(kind, formats, _names(kind)), ("", formats, non_pii_names)] * weight
        cases += [("", formats, [""])] * 2
    return [
        "\t".join([kind, "\v".join(formats), "\v".join(names)])
        for kind, formats, names in cases
    ]

"""Synthetic labelled tokens for training the secret scanner when no hand-labelled data exists."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    col,
    concat,
    concat_ws,
    element_at,
    explode,
    initcap,
    left,
    lit,
    lower,
    pmod,
    regexp_extract_all,
    right,
    sequence,
    sha2,
    split,
    transform,
    translate,
    unhex,
    upper,
    when,
    xxhash64,
)

from boutbook.llm.rows import pick_by_hash, sample_training_rows

# Words common in code identifiers, independent of the corpus domain.
IDENTIFIER_WORDS = """
    abstract account add address api application array async auth base buffer build cache callback
    class client column config connection content context controller count create current data date
    default delete description display document download element error event exception factory field
    file filter format function get group handler header http image import index input instance item
    java json key label layout length library list load local manager max message method model name
    node number object option output page parse password path product project property query read
    remove request resource response result search server service session set size source start
    state static string system table test text thread time token type update url user util value
    version view window with work write
""".split()
# Acronyms, abbreviations and numbers common in code identifiers.
ABBREVIATIONS = """
    addr aes alloc arg arm attr avg aws buf cbc cfg cmd cmp cnt cpu crc css csv ctrl ctx db dev dll
    dns dom dst ecdh env eof err fd fft fmt fn fs ftp gcc gpu gui hdr html id idx impl init int io
    ip jdbc jdk js jvm len lib md mem mgr msg mul num obj os pdf pkg png proc ptr py rgb rpc rsa sdk
    sha sql sqrt src ssh ssl std str svg sys tcp tls tmp txt udp ui uint uri usb utc utf uuid v vec
    win x xml zip
""".split()
NUMBERS = "0 1 2 3 4 5 6 8 10 11 12 16 32 64 86 100 128 256 384 512 1024".split()
# Each naming style is (word case, abbreviation case, *candidate separators).
IDENTIFIER_STYLES = (
    ("lower", "lower", "_"),
    ("lower", "lower", "_", "_", ""),
    ("lower", "lower", "_", "", ""),
    ("lower", "lower", "-", "-", "/", ""),
    ("upper", "upper", "_", "_", "_", ""),
    ("upper", "upper", "_", "-", "", ""),
    ("title", "title", ""),
    ("title", "upper", ""),
    ("title", "upper", "", "", "_"),
    ("title", "lower", "", "_", "/"),
)
IDENTIFIERS_PER_DRAW = 5


def generate_labelled_tokens(
    docs: DataFrame, sample_rows: int = 400, num_hashes: int = 4_000
) -> DataFrame:
    """Generate ``token, random`` training samples for a corpus without hand-labelled tokens.

    Negative samples are identifiers in common naming styles, built from the words of at most
    ``sample_rows`` documents, plus ``5 * num_hashes`` combinations of code words, abbreviations and
    numbers. Positive (random) samples are ``num_hashes`` hashes in each common key encoding.
    """
    hexadecimal = sha2(col("id").cast("string"), 256)
    base64 = F.base64(unhex(hexadecimal))
    base62 = translate(base64, "+/=", "")
    keys = [hexadecimal, upper(hexadecimal), base64, translate(base64, "+/=", "-_")]
    keys += [base62, upper(base62), lower(base62)]
    positives = docs.sparkSession.range(num_hashes).select(
        explode(array(*keys)), lit(True)
    )

    phrase_pattern = lit("[a-z]++(?:[^a-z]++[a-z]++){0,2}")
    prose = sample_training_rows(
        docs.select("doc_id", "text"), sample_rows
    ).repartition("doc_id")
    prose = prose.select(explode(regexp_extract_all(lower("text"), phrase_pattern, 0)))
    prose = prose.select(split("col", "[^a-z]+").alias("words"))
    code_identifiers = docs.sparkSession.range(
        IDENTIFIERS_PER_DRAW * num_hashes
    ).select(_generate_code_identifier())
    negatives = prose.select(_generate_prose_identifier(col("words"))).union(
        code_identifiers
    )
    return negatives.select("*", lit(False)).union(positives).toDF("token", "random")


def _generate_code_identifier() -> Column:
    style = split(
        pick_by_hash([",".join(style) for style in IDENTIFIER_STYLES], "style"), ","
    )

    def apply_case(word: Column, case: Column) -> Column:
        cased = when(case == "upper", upper(word)).when(case == "title", initcap(word))
        return cased.otherwise(word)

    def generate_part(position: Column) -> Column:
        letters = (
            pick_by_hash([*"abcdefghijklmnopqrstuvwxyz", *[""] * 9 * n], position, n)
            for n in range(4)
        )
        candidates = [
            apply_case(pick_by_hash(IDENTIFIER_WORDS, position), style[0])
        ] * 4
        candidates += [apply_case(pick_by_hash(ABBREVIATIONS, position), style[1])] * 3
        candidates += [
            apply_case(concat(*letters), style[1]),
            pick_by_hash(NUMBERS, position),
        ]
        separator = when(
            position > 0, pick_by_hash(F.slice(style, 3, 9), position, "joint")
        )
        return concat_ws(
            "", separator, pick_by_hash(array(*candidates), position, "part")
        )

    positions = sequence(lit(0), pick_by_hash("1223334", "parts").cast("int"))
    return concat(
        pick_by_hash(["_", *[""] * 19], "lead"),
        array_join(transform(positions, generate_part), ""),
    )


def _generate_prose_identifier(words: Column) -> Column:
    number = pmod(xxhash64(words, lit("number")), lit(10**12)).cast("string")
    pascal_case = array_join(transform(words, lambda word: initcap(word)), "")
    styles = [
        *(array_join(words, separator) for separator in ("", "_", "-", "/")),
        *(upper(array_join(words, separator)) for separator in ("", "_")),
        pascal_case,
        concat(element_at(words, -1), pascal_case, left(number, lit(1))),
        concat_ws("_", words, left(number, lit(4))),
        concat_ws("-", left(number, lit(4)), right(number, lit(2)), words),
        concat(lit("----"), words[0], lit("____")),
        number,
    ]
    return array(*styles)[pmod(xxhash64(words), lit(len(styles)))]

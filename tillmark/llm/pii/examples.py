"""Synthetic training examples for corpora without labelled spans.

Each text contains one random value in a known format, preceded by context that determines whether
it is PII. A model trained on these learns formats and cue words; labelled texts from the target
corpus improve it further.
"""

import string
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    concat,
    length,
    lit,
    pmod,
    size,
    split,
    struct,
    substring,
    transform,
    try_element_at,
    xxhash64,
)

from tillmark.llm.expressions import nested_literal
from tillmark.workspace import materialize

# In a mask, each of these symbols is replaced with a random character from its alphabet.
_ALPHABETS = {
    "#": string.digits,
    "^": string.ascii_uppercase,
    "~": string.ascii_lowercase,
    "%": string.digits + "abcdef",
    "&": string.ascii_uppercase + string.digits,
    "*": string.ascii_letters + string.digits,
}
_PREFIXES = [
    "",
    "Thanks again. ",
    "As agreed,\n",
    "und dann ",
    "et puis ",
    "see below; ",
]
_SUFFIXES = ["", ".", " and so on.", ", if needed", "\nThat is all.", "!", " | next"]
_NO_CUE = "|and |it was |the |with "


class _ExampleSpec(NamedTuple):
    """A template for examples of `kind` (None for non-PII), with '|'-separated alternatives."""

    kind: str | None
    leads: str
    masks: str
    tails: str = ""


_CARD_FORMATS = (
    "################|#### #### #### ####|####-####-####-####|#### ###### #####"
)
_NUMBER_FORMATS = "########|##########|############|#############"
_PHONE_FORMATS = "(###) ###-####|###-###-####|###.###.####|0# ## ## ## ##|0## #### ####"
_SHORT_PHONE_FORMATS = "###-####|0###/#######|0#### ######"
_ID_FORMATS = "^########|^^######^|### ## ####"
_DATE_FORMATS = "19##-0#-1#|20##-1#-2#|1#/0#/19##|2#.0#.19##|1# March 19##|June #, 19##"
_TOKEN_FORMATS = f"{'%' * 32}|{'%' * 40}|{'*' * 23}#|#{'*' * 35}"
_NAME_FORMATS = "^~~~ ^~~~~~|^~~~~~ ^~~~|^~ ^~~~~~~~|^~~~ ^~~~~ ^~~~~~"
_STREET_FORMATS = "### ^~~~~ Street|## ^~~ ^~~~~ Road|# ^~~~~~ Ave"
_DEVICE_ADDRESS_FORMATS = f"{'%%:' * 5}%%|{'%%%%:' * 7}%%%%|2001:%%%:%%::%%%%"
_CONFIG_VALUE_FORMATS = f"********|~~~~~~##!|{'%' * 18}|~~~~~~~~~"

_EXAMPLE_SPECS = (
    _ExampleSpec("account_number", f"card |paid by Visa {_NO_CUE}", _CARD_FORMATS),
    _ExampleSpec("account_number", "account number |acct |Konto ", _NUMBER_FORMATS),
    _ExampleSpec(
        None,
        "order |tracking number |serial |ISBN |invoice #|3.",
        f"{_CARD_FORMATS}|{_NUMBER_FORMATS}",
    ),
    _ExampleSpec(
        None,
        f"${_NO_CUE}",
        f"{_NUMBER_FORMATS}|978-#-##-######-#|## ## ## ## ## ##|# # # # # # # # #",
    ),
    _ExampleSpec(
        None, _NO_CUE, "### ### ###|################|## ###", " people| bytes| km"
    ),
    _ExampleSpec("local_phone", f"call me on |Tel. |phone: {_NO_CUE}", _PHONE_FORMATS),
    _ExampleSpec("local_phone", "call |Telefon |mobile: ", _SHORT_PHONE_FORMATS),
    _ExampleSpec(
        None,
        "part |order |SKU |ticket ",
        f"{_PHONE_FORMATS}|{_SHORT_PHONE_FORMATS}|{_ID_FORMATS}|###-##-####",
    ),
    _ExampleSpec(
        None,
        f"pages {_NO_CUE}",
        "###-####|##-##|19##-20##|##.##|###.###|##/##|##.###.##.###",
    ),
    _ExampleSpec("national_id", f"SSN {_NO_CUE}", "###-##-####"),
    _ExampleSpec(
        "national_id", "passport |social security number |tax id: ", _ID_FORMATS
    ),
    _ExampleSpec(None, _NO_CUE, _ID_FORMATS),
    _ExampleSpec(
        "iban", f"IBAN {_NO_CUE}", "^^## #### #### #### #### ##|^^##^^^^##############"
    ),
    _ExampleSpec(
        None, "tracking |serial |model ", "^^##&&&&&&&&&&&&|^^################"
    ),
    _ExampleSpec(
        "birth_date", "born on |date of birth: |DOB |geboren am ", _DATE_FORMATS
    ),
    _ExampleSpec(None, f"published |updated on {_NO_CUE}", _DATE_FORMATS),
    _ExampleSpec("street_address", f"lives at {_NO_CUE}", _STREET_FORMATS),
    _ExampleSpec(None, "in |since ", "19## ^~~~ Street|20## ^~~~~~~ Court"),
    _ExampleSpec("device_address", f"client {_NO_CUE}", _DEVICE_ADDRESS_FORMATS),
    _ExampleSpec(None, f"at {_NO_CUE}", "##:##:##|#:##:##|#:#:#|%::%"),
    _ExampleSpec(
        "access_key",
        f"key {_NO_CUE}",
        f"AKIA{'&' * 15}#|ghp_#{'*' * 35}|sk-#{'*' * 31}",
    ),
    _ExampleSpec("access_key", "Bearer |the access key is |secret ", _TOKEN_FORMATS),
    _ExampleSpec(
        None,
        f"commit |checksum {_NO_CUE}",
        f"{_TOKEN_FORMATS}|{'%' * 8}-%%%%-%%%%-%%%%-{'%' * 12}",
    ),
    _ExampleSpec(None, _NO_CUE, "~~~~~-~~~~-~~~~~~-20##|~~~~_~~~~~~_~~~~~~~_#"),
    _ExampleSpec(
        "password",
        "password=|Password: |pwd = |DB_PASSWORD=|api_key: ",
        _CONFIG_VALUE_FORMATS,
    ),
    _ExampleSpec(
        "password",
        'token = "|"secret": "|passwd="',
        f"{_CONFIG_VALUE_FORMATS}|{_TOKEN_FORMATS}",
        '"',
    ),
    _ExampleSpec(
        None,
        'colour=|Note: |id = |Subject: |path="|https:|width: ',
        f"{_CONFIG_VALUE_FORMATS}|{_TOKEN_FORMATS}",
    ),
    _ExampleSpec(
        "spelled_email",
        f"email {_NO_CUE}",
        "~~~~ [at] ~~~~~ [dot] ~~~|~~~.~~~~(at)~~~~.~~",
    ),
    _ExampleSpec(
        "spelled_email",
        "write to |email |contact: ",
        "~~~~ at ~~~~~ dot ~~~|~~~ at ~~~~~.~~~",
    ),
    _ExampleSpec(
        None, "(we |(they have ", "~~~~~~ at ~~~~~.~~~|~~ at ~~~~~~~~.~~|~~~~ at ##.##"
    ),
    _ExampleSpec(
        "name", "Dear |Mr. |Dr |my name is |Frau |Signed, |Patient ", _NAME_FORMATS
    ),
    _ExampleSpec(
        None,
        f"visit |in |the Dr said that {_NO_CUE}",
        f"{_NAME_FORMATS}|{'^~~~ ' * 12}^~",
    ),
)


def synthetic_examples(
    spark: SparkSession, per_case: int = 160, seed: int = 0
) -> DataFrame:
    """Generate synthetic texts with labelled `spans`, in the schema `fit_span_model` expects."""
    specs = [
        {
            "kind": spec.kind,
            **{
                field: getattr(spec, field).split("|")
                for field in _ExampleSpec._fields[1:]
            },
        }
        for spec in _EXAMPLE_SPECS
    ]
    fields_ddl = ",".join(
        f"{field}:array<string>" for field in _ExampleSpec._fields[1:]
    )
    spec = nested_literal(specs, f"array<struct<kind:string,{fields_ddl}>>")[
        col("id") % len(specs)
    ]

    def sample_index(count: Column, *salt: Column) -> Column:
        return pmod(xxhash64("id", lit(seed), *salt), count).cast("int")

    def sample_from(options: Column) -> Column:
        return options[sample_index(size(options), options)]

    def sample_char(symbol: Column, position: Column) -> Column:
        alphabets = nested_literal(_ALPHABETS, "map<string,string>")
        alphabet = coalesce(try_element_at(alphabets, symbol), symbol)
        return substring(alphabet, sample_index(length(alphabet), position) + 1, 1)

    examples = spark.range(per_case * len(specs)).select(
        spec["kind"].alias("kind"),
        concat(sample_from(lit(_PREFIXES)), sample_from(spec["leads"])).alias("before"),
        array_join(
            transform(split(sample_from(spec["masks"]), ""), sample_char), ""
        ).alias("value"),
        concat(sample_from(spec["tails"]), sample_from(lit(_SUFFIXES))).alias("after"),
    )
    start = length("before")
    span = struct("kind", start.alias("start"), (start + length("value")).alias("end"))
    spans = F.filter(array(span), lambda x: x["kind"].isNotNull())
    text = concat("before", "value", "after")
    return materialize(examples.select(text.alias("text"), spans.alias("spans")))

"""Built-in catalogue of licence texts and one-line notices for licence scanning.

Licences are named by SPDX identifier, taken from the file names in ``licence_texts`` up to the first underscore. Zlib,
Unlicense, Apache-1.1, AGPL and the CC-BY licences have notices only. Add texts with ``read_licence_folder``.
"""

from collections.abc import Iterator
from importlib import resources
from itertools import product

from pyspark.sql import DataFrame, SparkSession

from passerby.sources.files import literal_path
from passerby.sources.tables import create_local_df

# Sentence fragments that are combined to generate notices.
_NOTICE_SUBJECTS = (
    "",
    *(
        f"This {noun} is "
        for noun in ("work", "file", "code", "software", "project", "text")
    ),
)
_NOTICE_VERBS = ("licensed", "released", "distributed", "available")

# The text after this line is an appendix on how to apply the licence, which many copies omit.
_END_OF_TERMS = "END OF TERMS AND CONDITIONS"

# Licence family -> (common titles, versions).
_LICENCE_FAMILIES = {
    "MIT": (("MIT License",), ()),
    "ISC": (("ISC License",), ()),
    "Zlib": (("zlib License",), ()),
    "Unlicense": ((), ()),
    "BSD-2-Clause": (("BSD 2-Clause License", "2-Clause BSD License"), ()),
    "BSD-3-Clause": (("BSD 3-Clause License", "3-Clause BSD License"), ()),
    "Apache": (("Apache License",), ("1.1", "2.0")),
    "MPL": (("Mozilla Public License",), ("1.1", "2.0")),
    "GPL": (("GNU General Public License", "GNU GPL"), ("2.0", "3.0")),
    "LGPL": (("GNU Lesser General Public License", "GNU LGPL"), ("2.1", "3.0")),
    "AGPL": (("GNU Affero General Public License", "GNU AGPL"), ("3.0",)),
    "CC0": ((), ("1.0",)),
    **{
        f"CC-BY{suffix}": ((), ("3.0", "4.0"))
        for suffix in ("", "-SA", "-ND", "-NC", "-NC-SA", "-NC-ND")
    },
}


def standard_licences(spark: SparkSession) -> DataFrame:
    """Return ``licence`` and ``text`` for full licences (with and without appendix), the Apache header and notices."""
    files = resources.files(__package__).joinpath("licence_texts").iterdir()
    texts = [
        (file.name.removesuffix(".txt").partition("_")[0], file.read_text("utf-8"))
        for file in files
    ]
    terms_only = [
        (name, text.partition(_END_OF_TERMS)[0] + _END_OF_TERMS)
        for name, text in texts
        if _END_OF_TERMS in text
    ]
    titled = [
        (name, f"{title}\n{text}")
        for name, text in texts
        if name in _LICENCE_FAMILIES
        for title in _title_variants(name)
    ]
    return create_local_df(
        spark,
        [*texts, *terms_only, *titled, *_generate_notices()],
        {"licence": "string", "text": "string"},
    )


def read_licence_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Read each file in a folder as a row of ``licence`` (the file name without ``.txt``) and ``text``."""
    files = spark.read.text(literal_path(folder), wholetext=True)
    return files.selectExpr(
        "regexp_replace(_metadata.file_name, '[.]txt$', '') AS licence", "value AS text"
    )


def _title_variants(family: str) -> Iterator[str]:
    """Return the headings commonly added to an untitled licence text, such as ``The MIT License (MIT)``."""
    return map(
        "".join,
        product(("", "The "), _LICENCE_FAMILIES[family][0], ("", f" ({family})")),
    )


def _generate_notices() -> Iterator[tuple[str, str]]:
    yield "LicenseRef-All-Rights-Reserved", "All rights reserved."
    for licence, names in _names():
        yield licence, f"SPDX-License-Identifier: {licence}"
        for subject, verb, name in product(_NOTICE_SUBJECTS, _NOTICE_VERBS, names):
            yield licence, f"{subject}{verb} under {name}."


def _names() -> Iterator[tuple[str, set[str]]]:
    for family, (titles, versions) in _LICENCE_FAMILIES.items():
        if not versions:
            yield family, {family, *(f"the {title}" for title in titles or [family])}
        for version in versions:
            version_labels = (
                version,
                f"version {version}",
                f"version {version.removesuffix('.0')}",
            )
            full_names = (
                f"the {title} {label}"
                for title, label in product(titles, version_labels)
            )
            yield f"{family}-{version}", {f"{family} {version}", *full_names}

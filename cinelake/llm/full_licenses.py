"""Full texts of the long licences, as they appear in licence files.

A licence without a template is misclassified as the most similar one, so earlier versions are included.
Four licences that differ from a related licence in only a few clauses are derived from its text.
The derived texts are for matching only and are not verbatim copies.
"""

from __future__ import annotations

from importlib.resources import files

_AFFERO_PREAMBLE = """Developers that use our General Public Licenses protect your rights with two steps: (1) assert
copyright on the software, and (2) offer you this License which gives you legal permission to copy, distribute
and/or modify the software.
A secondary benefit of defending all users' freedom is that improvements made in alternate versions of the
program, if they receive widespread use, become available for other developers to incorporate. Many developers
of free software are heartened and encouraged by the resulting cooperation. However, in the case of software
used on network servers, this result may fail to come about. The GNU General Public License permits making a
modified version and letting the public access it on a server without ever releasing its source code to the public.
The GNU Affero General Public License is designed specifically to ensure that, in such cases, the modified
source code becomes available to the community. It requires the operator of a network server to provide the
source code of the modified version running there to the users of that server. Therefore, public use of a
modified version, on a publicly accessible server, gives the public access to the source code of the modified version.
An older license, called the Affero General Public License and published by Affero, was designed to accomplish
similar goals. This is a different license, not a version of the Affero GPL, but Affero has released a new
version of the Affero GPL which permits relicensing under this license."""

_AFFERO_NETWORK = """13. Remote Network Interaction; Use with the GNU General Public License.
Notwithstanding any other provision of this License, if you modify the Program, your modified version must
prominently offer all users interacting with it remotely through a computer network (if your version supports
such interaction) an opportunity to receive the Corresponding Source of your version by providing access to the
Corresponding Source from a network server at no charge, through some standard or customary means of
facilitating copying of software. This Corresponding Source shall include the Corresponding Source for any work
covered by version 3 of the GNU General Public License that is incorporated pursuant to the following paragraph.
Notwithstanding any other provision of this License, you have permission to link or combine any covered work
with a work licensed under version 3 of the GNU General Public License into a single combined work, and to
convey the resulting work. The terms of this License will continue to apply to the part which is the covered
work, but the work with which it is combined will remain governed by version 3 of the GNU General Public License."""

_AFFERO_ADVICE = """If your software can interact with users remotely through a computer network, you should also make
sure that it provides a way for users to get its source. For example, if your program is a web application, its
interface could display a "Source" link that leads users to an archive of the code. There are many ways you could
offer source, and different solutions will be better for different programs; see section 13 for the specific
requirements."""

_ANY_ADAPTERS_LICENSE = """If You Share Adapted Material You produce, the Adapter's License You apply must not prevent
recipients of the Adapted Material from complying with this Public License."""

_NON_COMMERCIAL = """NonCommercial means not primarily intended for or directed towards commercial advantage or monetary
compensation. For purposes of this Public License, the exchange of the Licensed Material for other material
subject to Copyright and Similar Rights by digital file-sharing or similar means is NonCommercial provided there
is no payment of monetary compensation in connection with the exchange."""

_NO_DERIVATIVES = "For the avoidance of doubt, You do not have permission under this Public License to Share Adapted Material."


def load_full_texts() -> dict[str, str]:
    """Return the full licence texts keyed by SPDX identifier."""
    resources = files("cinelake.llm").joinpath("license_texts").iterdir()
    texts = {
        resource.name.removesuffix(".txt"): resource.read_text(encoding="utf-8")
        for resource in resources
    }
    attribution = _derive_attribution(texts["CC-BY-SA-4.0"])
    return texts | {
        "AGPL-3.0": _derive_agpl(texts["GPL-3.0"]),
        "CC-BY-4.0": attribution,
        "CC-BY-NC-4.0": _derive_non_commercial(attribution),
        "CC-BY-ND-4.0": _derive_no_derivatives(attribution),
    }


def _replace_clause(text: str, start: str, end: str, replacement: str = "") -> str:
    """Replace the text from `start` (inclusive) to `end` (exclusive) with `replacement`."""
    start_index = text.index(start)
    return f"{text[:start_index]}{replacement} {text[text.index(end, start_index) :]}"


def _derive_agpl(gpl: str) -> str:
    text = " ".join(gpl.split()).partition(
        "The GNU General Public License does not permit incorporating"
    )[0]
    text = text.replace("GNU General", "GNU Affero General").replace(
        "GNU GENERAL", "GNU AFFERO GENERAL"
    )
    text = _replace_clause(
        text, "We, the Free Software Foundation, use", "When we speak"
    )
    text = _replace_clause(
        text, "To protect your rights", "The precise terms", _AFFERO_PREAMBLE
    )
    text = _replace_clause(text, "13. Use with", "14. Revised", _AFFERO_NETWORK)
    text = _replace_clause(
        text,
        "If the program does terminal",
        "You should also get your employer",
        _AFFERO_ADVICE,
    )
    return text.replace("GNU GPL", "GNU AGPL").replace(
        "29 June 2007", "19 November 2007"
    )


def _derive_attribution(share_alike: str) -> str:
    text = " ".join(share_alike.split()).replace(
        "Attribution-ShareAlike", "Attribution"
    )
    text = _replace_clause(
        text, "BY-SA Compatible License means", "Copyright and Similar Rights means"
    )
    text = _replace_clause(text, "License Elements means", "Licensed Material means")
    text = _replace_clause(
        text, "Additional offer from the Licensor", "No downstream restrictions"
    )
    text = _replace_clause(text, "ShareAlike.", "Section 4", _ANY_ADAPTERS_LICENSE)
    return text.replace(", including for purposes of Section 3(b)", "")


def _derive_non_commercial(attribution: str) -> str:
    text = attribution.replace("Attribution 4.0", "Attribution-NonCommercial 4.0")
    for grant in (
        "in whole or in part",
        "reproduce, and Share Adapted Material",
        "of the contents of the database",
    ):
        text = text.replace(grant, f"{grant} for NonCommercial purposes only", 1)
    other_uses = "including when the Licensed Material is used other than for NonCommercial purposes"
    text = text.replace(
        "collect such royalties", f"collect such royalties, {other_uses}"
    )
    return text.replace("Share means", f"{_NON_COMMERCIAL} Share means")


def _derive_no_derivatives(attribution: str) -> str:
    text = attribution.replace("Attribution 4.0", "Attribution-NoDerivatives 4.0")
    text = _replace_clause(
        text, "Adapter's License means", "Copyright and Similar Rights means"
    )
    text = text.replace(
        "produce, reproduce, and Share Adapted",
        "produce and reproduce, but not Share, Adapted",
    )
    text = text.replace(
        "of the database;",
        "of the database, provided You do not Share Adapted Material;",
        1,
    )
    return text.replace(" (including in modified form)", "").replace(
        _ANY_ADAPTERS_LICENSE, _NO_DERIVATIVES
    )

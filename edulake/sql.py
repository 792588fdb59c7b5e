"""Reference SQL kept beside the queries it describes.

Some queries carry a plain SQL statement of what they return, in a ``.sql`` file next
to their code. The statements read the raw tables as views named after them and run
on a single-node SQL engine, which makes them an independent check of the Spark
plans on small inputs. ``{name}`` placeholders pull in shared fragments.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def reference_sql(module_dir: str, name: str, **params) -> str:
    """The statement in ``<module_dir>/<name>.sql`` with its placeholders filled."""
    text = (_HERE / module_dir / f"{name}.sql").read_text(encoding="utf-8")
    for key, fragment in (("accepted_records", "survey_accepted_records"), ("all_records", "survey_all_records")):
        if "{" + key + "}" in text:
            frag = (_HERE / "plans" / f"{fragment}.sql").read_text(encoding="utf-8")
            frag = "\n".join(line for line in frag.splitlines() if not line.startswith("--"))
            text = text.replace("{" + key + "}", frag)
    for key, value in params.items():
        text = text.replace("{" + key + "}", str(value))
    return text

"""Reference implementations of each query in plain DuckDB SQL.

The statements are stored in each package's `sql` folder, named after what they compute, and read
the exported tables by name. They favour clarity over scalability, and the tests validate the Spark
jobs against them. A `${name}` placeholder expands to another statement.
"""

from pathlib import Path
from string import Template


def load_sql_statements(*extra_folders: Path) -> dict[str, str]:
    """Load the fully expanded SQL statements of the library and `extra_folders`, keyed by name."""
    folders = (Path(__file__).parent, *extra_folders)
    files = {
        path.stem: path for folder in folders for path in sorted(folder.rglob("*.sql"))
    }

    def render(name: str) -> str:
        template = Template(files[name].read_text(encoding="utf-8"))
        return template.substitute(
            {ref: render(ref) for ref in template.get_identifiers()}
        )

    return {name: render(name) for name in files}

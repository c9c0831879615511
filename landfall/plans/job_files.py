"""Loading and validation of job files.

Strings in a job file support variable substitution. ``${name}`` resolves from the caller's variables or the file's own
``variables`` defaults. ``${env.NAME}`` resolves from the environment, which keeps credentials out of the file.
``${here}`` is the file's folder.
"""

import os
import re
from collections.abc import Iterable, Mapping
from pathlib import Path
from typing import Any

import yaml
from pydantic import ValidationError

from landfall.errors import InvalidJobError
from landfall.plans.layouts import normalize_layout
from landfall.plans.spec import BatchJob, Job, StreamJob

_JOB_CLASS_BY_KIND = {
    "incremental": BatchJob,
    "snapshot": BatchJob,
    "stream": StreamJob,
}
_VARIABLE_PATTERN = re.compile(r"\$\{([\w.]+)\}")


def find_job_files(paths: Iterable[str | Path]) -> list[Path]:
    """Return the given paths, expanding each folder to its YAML files sorted by name."""
    files = []
    for path in map(Path, paths):
        if path.is_dir():
            files += sorted(
                file for file in path.iterdir() if file.suffix in (".yaml", ".yml")
            )
        else:
            files.append(path)
    return files


def load_job(path: str | Path, /, **variables: Any) -> Job:
    """Load and validate a job file. The job is named after the file unless it sets ``name``."""
    path = Path(path)
    settings = _read_settings(path)
    defaults = settings.pop("variables", None) or {}
    if not isinstance(defaults, dict):
        raise InvalidJobError("variables: must be a mapping")
    merged_variables = {
        "here": f"file:{path.resolve().parent}",
        **defaults,
        **variables,
    }
    return parse_job(
        {
            "name": path.stem,
            **normalize_layout(_substitute_variables(settings, merged_variables)),
        }
    )


def parse_job(settings: Mapping[str, Any]) -> Job:
    """Validate the settings and build a job. Errors list every invalid key without exposing its value."""
    if str(settings.get("kind")) not in _JOB_CLASS_BY_KIND:
        raise InvalidJobError(f"kind: must be one of {', '.join(_JOB_CLASS_BY_KIND)}")
    try:
        return _JOB_CLASS_BY_KIND[settings["kind"]].model_validate(settings)
    except ValidationError as error:
        messages = (
            f"{'.'.join(map(str, e['loc'])) or 'job'}: {_format_validation_error(e)}"
            for e in error.errors()
        )
        raise InvalidJobError("; ".join(messages)) from None


def _read_settings(path: Path) -> dict[str, Any]:
    try:
        settings = yaml.safe_load(path.read_text(encoding="utf-8"))
    except (OSError, UnicodeDecodeError) as error:
        raise InvalidJobError(f"{path} cannot be read") from error
    except (yaml.YAMLError, ValueError) as error:
        # Suppress the parser's message because it quotes the line, which may contain a password.
        mark = getattr(error, "problem_mark", None)
        raise InvalidJobError(
            f"{path} is not valid YAML" + (f" at line {mark.line + 1}" if mark else "")
        ) from None
    if not isinstance(settings, dict):
        raise InvalidJobError(f"{path} holds no settings")
    return settings


def _format_validation_error(error: Mapping[str, Any]) -> str:
    messages_by_type = {"extra_forbidden": "unknown key", "missing": "missing key"}
    return messages_by_type.get(
        error["type"], error["msg"].removeprefix("Value error, ")
    )


def _substitute_variables(value: Any, variables: Mapping[str, Any]) -> Any:
    if isinstance(value, dict):
        return {
            key: _substitute_variables(item, variables) for key, item in value.items()
        }
    if isinstance(value, list):
        return [_substitute_variables(item, variables) for item in value]
    if not isinstance(value, str):
        return value
    if full_match := _VARIABLE_PATTERN.fullmatch(value):
        return _resolve_variable(full_match[1], variables)
    return _VARIABLE_PATTERN.sub(
        lambda match: str(_resolve_variable(match[1], variables)), value
    )


def _resolve_variable(name: str, variables: Mapping[str, Any]) -> Any:
    scope = os.environ if name.startswith("env.") else variables
    if name.removeprefix("env.") not in scope:
        raise InvalidJobError(f"variable {name} is not set")
    return scope[name.removeprefix("env.")]

"""Load experiment settings from layered YAML (or JSON) config files."""

from __future__ import annotations

from collections.abc import Iterator
from pathlib import Path
from typing import Any

from pairmill.errors import SettingsError
from pairmill.reporting import log
from pairmill.settings import DEFAULTS, Experiment

# Config file sections, each mapping its keys to setting names where the two differ.
_SECTIONS: dict[str, dict[str, str]] = {
    "teacher": {"model": "teacher_model"},
    "seeds": {"files": "seed_files"},
    "generation": {},
    "quality": {},
    "student": {"model": "student_model", "batch_size": "student_batch_size"},
}


def load_experiment(*paths: str) -> Experiment:
    """Load and merge config files, with later files overriding earlier ones key by key.

    Missing or null settings use their defaults. Unknown keys log a warning, since they are probably typos.
    """
    config: dict[str, Any] = {}
    for path in paths:
        config = _merge_config(config, dict(_read_settings(path)))
    return Experiment(
        **{
            name: _validate_setting_type(name, value)
            for name, value in config.items()
            if value is not None
        }
    )


def _merge_config(base: Any, override: Any) -> Any:
    if isinstance(base, dict) and isinstance(override, dict):
        return base | {
            key: _merge_config(base.get(key), value) for key, value in override.items()
        }
    return override


def _read(path: str) -> Any:
    try:
        import yaml
    except ImportError as error:
        raise SettingsError(
            "Reading configuration files needs the PyYAML package."
        ) from error
    try:
        return yaml.safe_load(Path(path).read_text(encoding="utf-8"))
    except (OSError, yaml.YAMLError) as error:
        raise SettingsError(
            f"Cannot read the configuration file {path}: {error}"
        ) from error


def _as_mapping(content: Any, location: str) -> dict[str, Any]:
    if not isinstance(content, dict | None):
        raise SettingsError(f"{location} must hold keys with values.")
    return content or {}


def _read_settings(path: str) -> Iterator[tuple[str, Any]]:
    for section, content in _as_mapping(_read(path), path).items():
        entries = (
            _as_mapping(content, f"Section {section} of {path}")
            if section in _SECTIONS
            else {section: content}
        )
        for key, value in entries.items():
            name = _SECTIONS.get(section, {}).get(key, key)
            if name in vars(DEFAULTS):
                yield name, value
            else:
                log.warning("%s: ignoring %r, which is not a setting.", path, key)


def _validate_setting_type(name: str, value: Any) -> Any:
    expected_type = type(getattr(DEFAULTS, name))
    # YAML parses 1 as an integer and 1e-4 as a string.
    accepted_types = {float: (float, int, str), tuple: (list,)}.get(
        expected_type, (expected_type,)
    )
    try:
        if type(value) in accepted_types:
            return expected_type(value)
    except ValueError:
        pass
    raise SettingsError(
        f"{name} is {value!r}; it must be of type {accepted_types[0].__name__}."
    )

"""Base class for all job file configuration models."""

from collections.abc import Iterator

from pydantic import BaseModel, ConfigDict, SecretStr


class Settings(BaseModel):
    """Immutable, validated settings. Unknown keys are rejected so that typos are never silently ignored."""

    model_config = ConfigDict(
        extra="forbid",
        frozen=True,
        coerce_numbers_to_str=True,
        hide_input_in_errors=True,
    )

    def require_one_of(self, *names: str) -> None:
        """Fail validation unless exactly one of the named settings has a value."""
        values = {
            type(self).model_fields[name].alias or name: getattr(self, name)
            for name in names
        }
        provided_keys = [key for key, value in values.items() if value]
        if len(provided_keys) != 1:
            raise ValueError(
                f"set exactly one of {', '.join(values)}; found {' and '.join(provided_keys) or 'none'}"
            )

    def redact(self, message: str) -> str:
        """Return the message with all secrets from these settings masked."""
        for secret in sorted(filter(None, self._secrets()), key=len, reverse=True):
            message = message.replace(secret, "***")
        return message

    def _secrets(self) -> Iterator[str]:
        for _, value in self:
            for item in value.values() if isinstance(value, dict) else [value]:
                if isinstance(item, SecretStr):
                    yield item.get_secret_value()
                elif isinstance(item, Settings):
                    yield from item._secrets()

"""Column expressions: pure, JVM-side building blocks used by every operator."""

from reviewlake.functions.ids import decimal_id, key_from_path, landing_path
from reviewlake.functions.messages import (decoded_text, is_json_object, parse_flat_review,
                                           strip_bom)
from reviewlake.functions.names import clean_game_name, is_selectable_name, text_flag
from reviewlake.functions.time import day_start_of_epoch, epoch_date_text, utc_date

__all__ = [
    "clean_game_name", "day_start_of_epoch", "decimal_id", "decoded_text", "epoch_date_text", "is_json_object",
    "is_selectable_name", "key_from_path", "landing_path", "parse_flat_review", "strip_bom", "text_flag",
    "utc_date",
]

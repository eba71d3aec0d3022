"""Column expressions used across the datasets."""

from kerbside.functions.conversions import (
    fahrenheit_to_celsius, inch_to_millimeter, register_conversion_functions)
from kerbside.functions.dates import (
    date_spine, month_bounds, month_label, to_day)
from kerbside.functions.numeric import mean_2dp

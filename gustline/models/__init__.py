"""Wind, power, fault and turbine clustering models trained on the readings."""

"""Tests. They read sf0.001, sf0.01 and sf0.1 from the folder named by TEST_DATA_DIR."""

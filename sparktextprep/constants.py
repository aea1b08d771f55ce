"""Reserved ids and fixed parameters shared by every job."""

# Reserved token ids of the BERT-style vocabulary: padding, unknown, start
# (classification), end (separator) and mask.
PAD_ID = 0
UNK_ID = 100
CLS_ID = 101
SEP_ID = 102
MASK_ID = 103
SPECIAL_IDS = (PAD_ID, CLS_ID, SEP_ID)
SPECIAL_TOKENS = {PAD_ID: "[PAD]", UNK_ID: "[UNK]", CLS_ID: "[CLS]", SEP_ID: "[SEP]", MASK_ID: "[MASK]"}
FIRST_TOKEN_ID = 104
VOCAB_SIZE = 30528

# Label id of a token position that is not scored, and the text of "no label".
IGNORE_INDEX = -100
MISSING_LABEL = "-1"
UNLABELLED_ID = -1

DEFAULT_SEED = 42
MLM_PROBABILITY = 0.15
MLM_REPLACE = (0.8, 0.1, 0.1)
BLOCK_BATCH_ROWS = 1000

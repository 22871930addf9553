"""Response column names shared across operators."""

# The customer's own rating, used as the training label.
CUSTOMER_SCORE_COL = "survey_score"
# The sentiment score provided by the export's supplier.
SUPPLIER_SCORE_COL = "sentiment_score"
# The lexicon-based rating of the comment.
LEXICON_SCORE_COL = "new_sentiment_score"
# The rating predicted by the network.
PREDICTED_SCORE_COL = "predicted_sentiment_score"
# The continuous prediction from the gradient-boosted trees.
GBT_SCORE_COL = "gbt_predicted_sentiment_score"

# The expanded and lemmatized comment, used as input to the models and term counts.
TEXT_COL = "expanded_comment"
AGENT_COL = "agent_username"

"""Statistical estimates that account for suppression and small samples. The published mart never includes them."""

"""RxNorm drug terminology: release files, concept graph and NDCs."""

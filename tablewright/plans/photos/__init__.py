"""Photo label validation and neural networks for age regression and image classification."""

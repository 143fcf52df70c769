"""Batched box-constrained quasi-Newton optimisation for many small, independent problems."""

import numpy as np

MAX_STEPS = 200
MAX_STEP_SIZE = 0.5
# Relative ridge term added to the Hessian diagonal on every update to keep the matrix non-singular.
RIDGE = 1e-5
TINY = 1e-300


def minimize(objective, start, free_mask, hessian_diag, tolerance):
    """Minimise one function per row within [-1, 1], optimising only the entries of `start` in `free_mask`.

    `objective(points, rows)` returns the losses and gradients for the given rows, and `hessian_diag` is an
    initial estimate of the Hessian diagonal. A row converges once both the last and the predicted loss
    reduction are within `tolerance`. Returns the best points, their losses, and a mask of the rows that
    converged within `MAX_STEPS`.

    Trial points are rounded to a precision much finer than the tolerance can resolve. This stops floating-point
    errors, which vary across batches and machines, from accumulating until they change the fitted model.
    """
    free_cols, rows = free_mask.any(axis=0), np.arange(len(start))
    best_x = np.where(free_mask, start, 0.0)
    best_loss, grad = objective(best_x, rows)
    grad, free_mask = (
        np.where(free_mask & np.isfinite(grad), grad, 0.0)[:, free_cols],
        free_mask[:, free_cols],
    )
    hessian = hessian_diag[:, free_cols][:, :, None] * np.eye(free_cols.sum())
    radius, reduction = np.full(len(rows), MAX_STEP_SIZE), np.full(len(rows), np.inf)
    decimals = round(3 - np.log10(tolerance) / 2)

    for _ in range(MAX_STEPS):
        x = best_x[rows][:, free_cols]
        step = _newton_step(hessian, grad, x, free_mask[rows])
        step *= (radius / np.maximum(np.abs(step).max(axis=1, initial=TINY), radius))[
            :, None
        ]
        predicted_reduction = -np.vecdot(grad, step)
        active = (predicted_reduction > tolerance) | (
            (reduction > tolerance) & (predicted_reduction > tolerance / 100)
        )
        rows, x, step, grad, hessian, radius = (
            v[active] for v in (rows, x, step, grad, hessian, radius)
        )
        if not len(rows):
            break

        trial = best_x[rows]
        trial[:, free_cols] = np.clip(x + step, -1.0, 1.0).round(decimals)
        step = trial[:, free_cols] - x
        loss, new_grad = objective(trial, rows)
        new_grad = new_grad[:, free_cols] * free_mask[rows]
        is_finite = np.isfinite(loss + new_grad.sum(axis=1))
        hessian[is_finite] = _damped_bfgs_update(
            hessian[is_finite], step[is_finite], (new_grad - grad)[is_finite]
        )

        accept = is_finite & (loss < best_loss[rows])
        reduction = np.where(accept, best_loss[rows] - loss, 0.0)
        best_x[rows[accept]], best_loss[rows[accept]], grad[accept] = (
            trial[accept],
            loss[accept],
            new_grad[accept],
        )
        step_norm = np.abs(step).max(axis=1)
        radius = np.where(
            accept, np.clip(2.0 * step_norm, radius, MAX_STEP_SIZE), step_norm / 3.0
        )
    return best_x, best_loss, ~np.isin(np.arange(len(best_x)), rows)


def _newton_step(hessian, grad, x, free_mask):
    """Solve for the Newton step, fixing variables that are at a bound and would otherwise violate it."""
    at_bound, step = np.abs(x) >= 1.0, -grad
    free_mask = free_mask.copy()
    rows = np.arange(len(step))
    while len(rows):
        free_mask &= ~(at_bound & (x * step > 0))
        system = np.where(
            free_mask[rows, :, None] & free_mask[rows, None, :],
            hessian[rows],
            np.eye(grad.shape[1]),
        )
        step[rows] = -np.linalg.solve(system, (grad * free_mask)[rows, :, None])[
            :, :, 0
        ]
        rows = np.flatnonzero((free_mask & at_bound & (x * step > 0)).any(axis=1))
    return step


def _damped_bfgs_update(hessian, step, grad_diff):
    """Apply the BFGS update, with Powell's damping to keep the matrices positive definite."""
    predicted_diff = np.matvec(hessian, step)
    curvature = np.maximum(np.vecdot(step, predicted_diff), TINY)
    damping = (
        0.8
        * curvature
        / np.maximum(curvature - np.vecdot(step, grad_diff), 0.8 * curvature)
    )
    grad_diff = predicted_diff + damping[:, None] * (grad_diff - predicted_diff)
    damped_curvature = np.maximum(np.vecdot(step, grad_diff), 0.2 * curvature)
    update = grad_diff / np.sqrt(damped_curvature)[:, None]
    downdate = predicted_diff / np.sqrt(curvature)[:, None]
    hessian = (
        hessian
        + update[:, :, None] * update[:, None, :]
        - downdate[:, :, None] * downdate[:, None, :]
    )
    return hessian * (1.0 + RIDGE * np.eye(step.shape[1]))
